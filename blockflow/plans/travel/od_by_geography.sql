-- uses: monthly_od_home
SELECT
    level, month, origin, destination, coalesce(category, 'All') AS category,
    CAST(sum(visitor_count) AS BIGINT) AS visitor_count, count(*) AS n_flows
FROM (
    SELECT *, left(visitor_home_cbgs, digits) AS origin, left(poi_cbg, digits) AS destination
    FROM (SELECT *, unnest(['tract', 'county', 'state']) AS level, unnest([11, 5, 2]) AS digits FROM monthly_od_home)
)
GROUP BY level, month, origin, destination, ROLLUP (category)
