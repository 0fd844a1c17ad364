-- uses: monthly_od_home
SELECT
    month, poi_cbg, category,
    CAST(row_number() OVER (destination ORDER BY visitor_count DESC, visitor_home_cbgs) AS INTEGER) AS origin_rank,
    visitor_home_cbgs, visitor_count, visitor_count / sum(visitor_count) OVER destination AS share
FROM monthly_od_home
WINDOW destination AS (PARTITION BY month, poi_cbg, category)
QUALIFY origin_rank <= 10
