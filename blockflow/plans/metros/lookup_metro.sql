-- uses: monthly_od_home, county_metro_lookup
SELECT
    month, visitor_home_cbgs, category, poi_cbg, visitor_count,
    left(poi_cbg, 5) AS poi_county, left(visitor_home_cbgs, 5) AS bg_county, finish.msa AS poi_msa, start.msa AS bg_msa
FROM monthly_od_home
LEFT JOIN county_metro_lookup AS start ON start.countyfips = left(visitor_home_cbgs, 5)
LEFT JOIN county_metro_lookup AS finish ON finish.countyfips = left(poi_cbg, 5)
