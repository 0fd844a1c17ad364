-- uses: pattern_lines
SELECT
    source_file, row_seq, month, place_id, naics_code, poi_cbg, raw_visitor_counts,
    visitor_home_cbgs, visitor_daytime_cbgs
FROM pattern_lines
WHERE selected AND month BETWEEN DATE '2024-01-01' AND DATE '2024-05-01'
