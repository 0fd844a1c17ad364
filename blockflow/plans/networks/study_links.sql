-- The 2024 home flows per origin and destination, with their metro if they stay in one.
-- uses: lookup_metro
SELECT
    visitor_home_cbgs AS origin, poi_cbg AS destination, CASE WHEN bg_msa = poi_msa THEN bg_msa END AS msa,
    CAST(sum(visitor_count) AS BIGINT) AS visitors
FROM lookup_metro
WHERE year(month) = 2024
GROUP BY ALL
