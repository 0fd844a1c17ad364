-- uses: current_patterns, line_origins
SELECT
    month, CAST(origin AS BIGINT) || category || CAST(destination AS BIGINT) AS id,
    CAST(sum(visitors) AS BIGINT) AS visitor_count, destination AS poi_cbg, origin AS visitor_home_cbgs, category
FROM line_origins
SEMI JOIN current_patterns USING (source_file, row_seq)
WHERE origin_kind = 'home' AND month(month) <= 5
    AND category IS NOT NULL AND destination IS NOT NULL AND origin IS NOT NULL
GROUP BY ALL
