-- uses: point_in_polygon
SELECT
    geoid,
    count(*) FILTER (category = 'Dining') AS dining,
    count(*) FILTER (category = 'Education') AS education,
    count(*) FILTER (category = 'Health') AS health,
    count(*) FILTER (category = 'Maintenance') AS maintenance,
    count(*) FILTER (category = 'Recreation') AS recreation
FROM point_in_polygon
WHERE category IS NOT NULL
GROUP BY geoid
