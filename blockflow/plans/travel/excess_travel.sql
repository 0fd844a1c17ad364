-- uses: flow_distances, place_supply
WITH trips AS (
    SELECT * FROM flow_distances WHERE msa IS NOT NULL AND year(month) = 2024
), served AS (
    SELECT geoid, category FROM place_supply UNION SELECT poi_cbg, category FROM trips
), closest AS (
    SELECT
        visitor_home_cbgs, category,
        min(2 * 6371 * asin(sqrt(
            sin(radians(a.intptlat - b.intptlat) / 2) ^ 2
            + cos(radians(a.intptlat)) * cos(radians(b.intptlat)) * sin(radians(a.intptlon - b.intptlon) / 2) ^ 2
        ))) AS least_km
    FROM (SELECT DISTINCT visitor_home_cbgs, category FROM trips)
    JOIN served USING (category)
    JOIN block_groups AS a ON a.geoid = visitor_home_cbgs
    JOIN block_groups AS b ON b.geoid = served.geoid
    GROUP BY ALL
)
SELECT
    msa, category, CAST(sum(visitor_count) AS BIGINT) AS visitors,
    sum(km * visitor_count) / visitors AS mean_km, sum(least_km * visitor_count) / visitors AS nearest_km,
    mean_km - nearest_km AS excess_km
FROM trips
JOIN closest USING (visitor_home_cbgs, category)
GROUP BY msa, category
