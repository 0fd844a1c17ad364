-- uses: pattern_lines, current_places, point_in_polygon
WITH claimed AS (
    SELECT place_id, destination FROM pattern_lines
    WHERE selected AND destination IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY place_id ORDER BY month DESC NULLS LAST, landed_at DESC, source_file DESC, row_seq DESC
    ) = 1
)
SELECT
    claimed.place_id, destination AS poi_cbg,
    if(bool_or(located.geoid = destination), destination, min(located.geoid)) AS geoid,
    CASE
        WHEN count(source_file) = 0 THEN 'no_place'
        WHEN count(located.geoid) = 0 THEN 'unlocated'
        WHEN bool_or(located.geoid = destination) THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM claimed
LEFT JOIN current_places USING (place_id)
LEFT JOIN point_in_polygon AS located USING (source_file, row_seq)
GROUP BY claimed.place_id, destination
