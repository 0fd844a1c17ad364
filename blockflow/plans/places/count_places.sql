-- uses: point_in_polygon, current_places
SELECT geoid, category, count(*) AS n_lines, count(is_current) AS n_places
FROM point_in_polygon
LEFT JOIN (SELECT source_file, row_seq, true AS is_current FROM current_places) USING (source_file, row_seq)
WHERE category IS NOT NULL
GROUP BY ALL
