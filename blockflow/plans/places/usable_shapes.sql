WITH objects AS MATERIALIZED (
    SELECT geoid, geometry FROM block_groups WHERE json_valid(geometry)
), decoded AS (
    SELECT
        geoid,
        TRY_CAST(CAST(
            CASE geometry ->> 'type'
                WHEN 'Polygon' THEN '[' || (geometry ->> 'coordinates') || ']'
                WHEN 'MultiPolygon' THEN geometry ->> 'coordinates'
            END AS JSON
        ) AS DOUBLE[][][][]) AS shape
    FROM objects
    WHERE json_type(geometry, '$.coordinates') = 'ARRAY'
)
SELECT * FROM decoded
WHERE list_min(list_transform(shape, lambda rings: len(rings))) > 0
    AND list_bool_and(list_transform(flatten(shape), lambda ring: len(ring) >= 4 AND ring[1] = ring[-1]))
    AND list_min(list_transform(flatten(flatten(shape)), lambda xy: list_count(xy))) >= 2
