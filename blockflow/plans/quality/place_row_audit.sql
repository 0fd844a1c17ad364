-- uses: place_lines, point_in_polygon
SELECT
    source_file,
    CASE
        WHEN category IS NULL THEN 'no_category'
        WHEN NOT usable_point THEN 'bad_point'
        WHEN n_shapes IS NULL THEN 'outside'
        WHEN n_shapes = 1 THEN 'single'
        ELSE 'shared'
    END AS outcome,
    count(*) AS n_rows, CAST(coalesce(sum(n_shapes), 0) AS BIGINT) AS n_counted
FROM place_lines
LEFT JOIN (
    SELECT source_file, row_seq, count(*) AS n_shapes FROM point_in_polygon WHERE category IS NOT NULL GROUP BY ALL
) USING (source_file, row_seq)
GROUP BY ALL
