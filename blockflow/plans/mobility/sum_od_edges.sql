-- uses: map_items
SELECT
    source_file, month, key AS visitor_home_cbgs, category, destination AS poi_cbg,
    CAST(sum(visitors) AS BIGINT) AS visitor_count
FROM map_items
WHERE origin_kind = 'home' AND selected AND category IS NOT NULL AND destination IS NOT NULL
GROUP BY ALL
