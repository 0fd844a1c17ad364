-- uses: flow_distances
SELECT
    *, visitors / sum(visitors) OVER nation AS share,
    sum(visitors) OVER (nation ORDER BY from_km) / sum(visitors) OVER nation AS cumulative_share
FROM (
    SELECT
        month, category, list_max(list_filter([0, 1, 2, 5, 10, 20, 50, 100, 500], lambda edge: edge <= km)) AS from_km,
        count(*) AS n_flows, CAST(sum(visitor_count) AS BIGINT) AS visitors
    FROM flow_distances
    GROUP BY ALL
)
WINDOW nation AS (PARTITION BY month, category)
