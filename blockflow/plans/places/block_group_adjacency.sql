-- uses: shape_edges
WITH directed AS (
    SELECT geoid, x1, y1, x2, y2 FROM shape_edges UNION ALL SELECT geoid, x2, y2, x1, y1 FROM shape_edges
)
SELECT
    a.geoid, b.geoid AS neighbour,
    bool_or(a.x2 = b.x2 AND a.y2 = b.y2 AND (a.x2 <> x1 OR a.y2 <> y1)) AS shares_edge
FROM directed AS a
JOIN directed AS b USING (x1, y1)
WHERE a.geoid <> b.geoid
GROUP BY ALL
