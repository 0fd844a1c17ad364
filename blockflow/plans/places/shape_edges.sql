-- uses: usable_shapes
WITH parts AS (
    SELECT geoid, generate_subscripts(shape, 1) AS part, unnest(shape) AS rings FROM usable_shapes
), outlines AS (
    SELECT geoid, part, generate_subscripts(rings, 1) AS ring, unnest(rings) AS outline FROM parts
)
SELECT geoid, part, ring, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (SELECT geoid, part, ring, unnest(outline[:-2]) AS a, unnest(outline[2:]) AS b FROM outlines)
