-- uses: flow_distances
SELECT
    month, msa, category, CAST(total AS BIGINT) AS visitors, sum(km * visitor_count) / total AS mean_km,
    min(km) FILTER (2 * so_far >= total) AS median_km, min(km) FILTER (10 * so_far >= 9 * total) AS p90_km
FROM (
    SELECT *, sum(visitor_count) OVER metro AS total, sum(visitor_count) OVER (metro ORDER BY km) AS so_far
    FROM flow_distances
    WHERE msa IS NOT NULL
    WINDOW metro AS (PARTITION BY month, msa, category)
)
GROUP BY month, msa, category, total
