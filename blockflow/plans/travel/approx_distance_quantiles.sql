-- uses: flow_distances
SELECT month, category, percentile, CAST(total AS BIGINT) AS visitors, min(km) AS distance_km
FROM (
    SELECT
        month, category, km, unnest([25, 50, 75, 90, 99]) AS percentile,
        sum(visitor_count) OVER nation AS total, sum(visitor_count) OVER (nation ORDER BY km) AS so_far
    FROM flow_distances
    WINDOW nation AS (PARTITION BY month, category)
)
WHERE 100 * so_far >= percentile * total
GROUP BY ALL
