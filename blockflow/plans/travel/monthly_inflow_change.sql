-- uses: monthly_od_home
WITH calendar AS (
    SELECT poi_cbg, category, make_date(year, unnest([1, 2, 3, 4, 5]), 1) AS month
    FROM (SELECT DISTINCT poi_cbg, category, year(month) AS year FROM monthly_od_home)
), series AS (
    SELECT poi_cbg, category, month, CAST(coalesce(sum(visitor_count), 0) AS BIGINT) AS visitors
    FROM calendar
    LEFT JOIN monthly_od_home USING (poi_cbg, category, month)
    GROUP BY ALL
)
SELECT
    *, visitors - lag(visitors) OVER in_year AS change, change / nullif(lag(visitors) OVER in_year, 0) AS growth,
    CAST(sum(visitors) OVER in_year AS BIGINT) AS year_to_date
FROM series
WINDOW in_year AS (PARTITION BY poi_cbg, category, year(month) ORDER BY month)
