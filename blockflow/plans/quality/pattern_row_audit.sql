-- uses: pattern_lines, valid_maps
WITH copies AS (
    SELECT
        source_file, row_seq,
        row_number() OVER (
            PARTITION BY
                source_file, place_id, naics_code, poi_cbg, raw_visitor_counts, visitor_home_cbgs, visitor_daytime_cbgs
            ORDER BY row_seq
        ) AS nth_copy
    FROM patterns
)
SELECT
    source_file,
    CASE
        WHEN NOT selected THEN 'skipped_file'
        WHEN naics_code IS NULL OR poi_cbg IS NULL OR visitor_home_cbgs IS NULL THEN 'incomplete'
        WHEN category IS NULL THEN 'no_category'
        WHEN destination IS NULL THEN 'bad_destination'
        WHEN keys IS NULL THEN 'bad_map'
        WHEN len(keys) = 0 THEN 'empty_map'
        ELSE 'used'
    END AS outcome,
    month, count(*) AS n_rows, count(*) FILTER (nth_copy > 1) AS n_repeats
FROM pattern_lines
JOIN copies USING (source_file, row_seq)
LEFT JOIN (SELECT source_file, row_seq, keys FROM valid_maps WHERE origin_kind = 'home') USING (source_file, row_seq)
GROUP BY ALL
