-- uses: monthly_od_home, place_supply
SELECT
    geoid, category, CAST(coalesce(inflow, 0) AS BIGINT) AS visitors, coalesce(n_places, 0) AS n_places,
    visitors / place_supply.n_places AS visitors_per_place
FROM (
    SELECT poi_cbg AS geoid, category, sum(visitor_count) AS inflow
    FROM monthly_od_home
    WHERE year(month) = 2024
    GROUP BY ALL
)
FULL JOIN place_supply USING (geoid, category)
