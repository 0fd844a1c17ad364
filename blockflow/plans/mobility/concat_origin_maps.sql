-- uses: pattern_lines
SELECT
    source_file, destination AS poi_cbg, category, n_lines,
    if(length(text) <= 2, text, text[1] || replace(replace(text[2:-2], '{', ''), '}', '') || text[-1]) AS merged_text
FROM (
    SELECT
        source_file, destination, category, count(*) AS n_lines,
        string_agg(visitor_home_cbgs, ',' ORDER BY row_seq) AS text
    FROM pattern_lines
    WHERE selected AND category IS NOT NULL AND destination IS NOT NULL AND visitor_home_cbgs IS NOT NULL
    GROUP BY ALL
)
