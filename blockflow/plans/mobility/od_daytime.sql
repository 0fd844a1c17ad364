-- uses: file_flows
SELECT source_file, month, key AS visitor_daytime_cbgs, category, destination AS poi_cbg, visitors AS visitor_count
FROM file_flows
WHERE origin_kind = 'daytime'
