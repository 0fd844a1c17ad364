-- uses: od_home, valid_maps
SELECT * FROM od_home
UNION ALL
SELECT source_file, month, NULL, category, destination, NULL
FROM valid_maps
WHERE origin_kind = 'home' AND selected AND category IS NOT NULL AND destination IS NOT NULL
GROUP BY source_file, month, category, destination
HAVING sum(len(keys)) = 0
