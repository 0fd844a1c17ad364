-- uses: monthly_od_daytime, county_metro_lookup
SELECT month, poi_cbg, category, visitor_daytime_cbgs, visitor_count, start.msa, id
FROM monthly_od_daytime
JOIN county_metro_lookup AS start ON start.countyfips = left(visitor_daytime_cbgs, 5)
JOIN county_metro_lookup AS finish ON finish.countyfips = left(poi_cbg, 5)
WHERE start.msa = finish.msa
