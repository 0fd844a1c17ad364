-- uses: monthly_od_home_restated
SELECT month, visitor_home_cbgs, category, poi_cbg, visitor_count FROM monthly_od_home_restated
