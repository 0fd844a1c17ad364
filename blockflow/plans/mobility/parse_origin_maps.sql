-- uses: pattern_lines, valid_maps, line_origins
WITH lists AS (
    SELECT
        source_file, row_seq, origin_kind,
        list(key ORDER BY nth) AS origins, list(visitors ORDER BY nth) AS last_counts, sum(visitors) AS visitors
    FROM line_origins
    GROUP BY ALL
), valid AS (
    SELECT
        source_file, row_seq, coalesce(origins, []) AS origins, coalesce(last_counts, []) AS counts,
        CAST(coalesce(visitors, 0) AS BIGINT) AS visitors
    FROM valid_maps
    LEFT JOIN lists USING (source_file, row_seq, origin_kind)
    WHERE origin_kind = 'home'
)
SELECT
    source_file, row_seq, place_id,
    CASE WHEN visitor_home_cbgs IS NULL THEN 'missing' WHEN origins IS NULL THEN 'malformed' ELSE 'valid' END AS status,
    origins, counts, visitors
FROM pattern_lines
LEFT JOIN valid USING (source_file, row_seq)
