-- uses: place_supply, shape_edges
WITH rings AS (
    SELECT geoid, if(ring = 1, 1, -1) * abs(sum((x2 - x1) * ((y1 - intptlat) + (y2 - intptlat)))) / 2 AS area
    FROM shape_edges
    JOIN block_groups USING (geoid)
    GROUP BY geoid, part, ring
), shares AS (
    SELECT geoid, n_places, n_places / sum(n_places) OVER (PARTITION BY geoid) AS p FROM place_supply
), mixes AS (
    SELECT geoid, CAST(sum(n_places) AS BIGINT) AS n_places, sum(-p * ln(p)) / ln(5) AS mix FROM shares GROUP BY geoid
)
SELECT
    geoid, n_places, area * 111.195 * 111.195 * cos(radians(intptlat)) AS area_km2,
    CASE WHEN area_km2 > 0 THEN n_places / area_km2 END AS places_per_km2, mix
FROM mixes
JOIN (SELECT geoid, sum(area) AS area FROM rings GROUP BY geoid) USING (geoid)
JOIN block_groups USING (geoid)
