-- Ordered pairs of current places at most 250 m apart, each place with itself included.
-- uses: current_places
WITH points AS MATERIALIZED (FROM current_places WHERE usable_point)
SELECT
    a.place_id, b.place_id AS other_id,
    2 * 6371 * asin(sqrt(
        sin(radians(a.latitude - b.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ^ 2
    )) AS km
FROM points AS a
JOIN points AS b ON b.latitude BETWEEN a.latitude - 0.003 AND a.latitude + 0.003
WHERE km <= 0.25
