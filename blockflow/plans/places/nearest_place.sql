-- uses: current_places, prefix_categories
WITH distances AS NOT MATERIALIZED (
    SELECT
        geoid, category, place_id,
        sin(radians(latitude - intptlat) / 2) ^ 2
        + cos(radians(latitude)) * cos(radians(intptlat)) * sin(radians(longitude - intptlon) / 2) ^ 2 AS haversine
    FROM (SELECT *, unnest((SELECT list(DISTINCT category) FROM prefix_categories)) AS category FROM block_groups)
    JOIN (
        SELECT category, longitude, latitude, min(place_id) AS place_id
        FROM current_places
        WHERE usable_point
        GROUP BY ALL
    ) USING (category)
)
SELECT geoid, category, arg_min(place_id, haversine) AS place_id, 2 * 6371 * asin(sqrt(min(haversine))) AS distance_km
FROM distances
GROUP BY ALL
