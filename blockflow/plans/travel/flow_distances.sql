-- The monthly home flows between known block groups, with their distance and, if they stay in one, their metro.
-- uses: lookup_metro
SELECT
    month, visitor_home_cbgs, category, poi_cbg, visitor_count, CASE WHEN bg_msa = poi_msa THEN bg_msa END AS msa,
    2 * 6371 * asin(sqrt(
        sin(radians(a.intptlat - b.intptlat) / 2) ^ 2
        + cos(radians(a.intptlat)) * cos(radians(b.intptlat)) * sin(radians(a.intptlon - b.intptlon) / 2) ^ 2
    )) AS km
FROM lookup_metro
JOIN block_groups AS a ON a.geoid = visitor_home_cbgs
JOIN block_groups AS b ON b.geoid = poi_cbg
