-- uses: file_flows
SELECT source_file, month, key AS visitor_home_cbgs, category, destination AS poi_cbg, visitors AS visitor_count
FROM file_flows
WHERE origin_kind = 'home'
