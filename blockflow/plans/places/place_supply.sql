-- uses: point_in_polygon
SELECT geoid, category, count(*) AS n_places FROM point_in_polygon WHERE category IS NOT NULL GROUP BY ALL
