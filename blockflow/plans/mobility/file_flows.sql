-- uses: map_items
SELECT origin_kind, source_file, month, key, origin, category, destination, visitors
FROM map_items
WHERE selected AND category IS NOT NULL AND destination IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY origin_kind, source_file, destination, category, key ORDER BY row_seq DESC, nth DESC
) = 1
