-- uses: current_places, prefix_categories
WITH distances AS (
    SELECT
        geoid, category,
        2 * 6371 * asin(sqrt(
            sin(radians(latitude - intptlat) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(intptlat)) * sin(radians(longitude - intptlon) / 2) ^ 2
        )) AS km
    FROM block_groups
    JOIN (FROM current_places WHERE usable_point) ON latitude BETWEEN intptlat - 0.05 AND intptlat + 0.05
)
SELECT geoid, category, count(*) FILTER (km <= 1) AS within_1km, count(km) AS within_5km
FROM (SELECT geoid, unnest((SELECT list(DISTINCT category) FROM prefix_categories)) AS category FROM block_groups)
LEFT JOIN (FROM distances WHERE km <= 5) USING (geoid, category)
GROUP BY ALL
