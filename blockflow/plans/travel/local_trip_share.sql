-- uses: flow_distances
SELECT
    month, visitor_home_cbgs, msa, CAST(sum(visitor_count) AS BIGINT) AS visitors,
    CAST(sum(if(km <= 1.2, visitor_count, 0)) AS BIGINT) AS local_visitors,
    local_visitors / visitors AS local_share, sqrt(sum(km * km * visitor_count) / visitors) AS range_km
FROM flow_distances
WHERE msa IS NOT NULL
GROUP BY month, visitor_home_cbgs, msa
