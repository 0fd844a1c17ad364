-- uses: monthly_od_home
SELECT
    geoid, CAST(sum(sent) AS BIGINT) AS outbound, CAST(sum(received) AS BIGINT) AS inbound,
    min(month) AS first_month, max(month) AS last_month,
    left(geoid, 11) IN (SELECT left(geoid, 11) FROM block_groups) AS tract_known
FROM (
    SELECT month, visitor_home_cbgs AS geoid, visitor_count AS sent, 0 AS received FROM monthly_od_home
    UNION ALL
    SELECT month, poi_cbg, 0, visitor_count FROM monthly_od_home
)
WHERE geoid NOT IN (SELECT geoid FROM block_groups)
GROUP BY geoid
