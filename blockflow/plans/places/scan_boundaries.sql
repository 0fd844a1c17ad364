-- uses: shape_edges
SELECT geoid, n_polygons IS NOT NULL AS usable, described.* EXCLUDE (geoid)
FROM block_groups
LEFT JOIN (
    SELECT
        geoid,
        CAST(max(part) AS INTEGER) AS n_polygons,
        CAST(count(DISTINCT (part, ring)) - max(part) AS INTEGER) AS n_holes,
        CAST(count(DISTINCT (part, ring)) + count(*) AS INTEGER) AS n_positions,
        min(x1) AS min_lon, min(y1) AS min_lat, max(x1) AS max_lon, max(y1) AS max_lat
    FROM shape_edges
    GROUP BY geoid
) AS described USING (geoid)
