-- uses: current_patterns
SELECT
    place_id, month, source_file, category, destination AS poi_cbg, raw_visitor_counts,
    visitor_home_cbgs, visitor_daytime_cbgs
FROM current_patterns
