-- Casts a ray to the north against every edge of every shape whose extent holds the point.
-- uses: place_lines, scan_boundaries, shape_edges
WITH candidates AS MATERIALIZED (
    SELECT source_file, row_seq, geoid, place_id, category, longitude AS x, latitude AS y
    FROM place_lines
    JOIN scan_boundaries ON longitude BETWEEN min_lon AND max_lon AND latitude BETWEEN min_lat AND max_lat
    WHERE usable_point
)
SELECT DISTINCT source_file, row_seq, geoid, place_id, category
FROM candidates
JOIN shape_edges USING (geoid)
WHERE x BETWEEN least(x1, x2) AND greatest(x1, x2)
GROUP BY source_file, row_seq, geoid, place_id, category, part
HAVING bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND y BETWEEN least(y1, y2) AND greatest(y1, y2))
    OR count(*) FILTER ((x1 > x) <> (x2 > x) AND y < y1 + (x - x1) / (x2 - x1) * (y2 - y1)) % 2 = 1
