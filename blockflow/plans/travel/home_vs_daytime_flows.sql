-- uses: monthly_od_home, monthly_od_daytime
WITH home AS (
    SELECT *, visitor_count / sum(visitor_count) OVER (PARTITION BY month, poi_cbg, category) AS share
    FROM monthly_od_home
    WHERE month(month) = 1
), daytime AS (
    SELECT *, visitor_count / sum(visitor_count) OVER (PARTITION BY month, poi_cbg, category) AS share
    FROM monthly_od_daytime
)
SELECT
    month, poi_cbg, category,
    CAST(coalesce(sum(home.visitor_count), 0) AS BIGINT) AS home_visitors,
    CAST(coalesce(sum(daytime.visitor_count), 0) AS BIGINT) AS daytime_visitors,
    count(home.share + daytime.share) AS n_shared_origins,
    CASE WHEN home_visitors > 0 AND daytime_visitors > 0 THEN
        sum(least(coalesce(home.share, 0), coalesce(daytime.share, 0)))
    END AS overlap
FROM home
FULL JOIN daytime USING (month, poi_cbg, category, id)
GROUP BY month, poi_cbg, category
