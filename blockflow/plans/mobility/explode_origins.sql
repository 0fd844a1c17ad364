-- uses: valid_maps, line_origins
SELECT
    source_file, row_seq, origin_kind, key AS origin, valid_maps.place_id, valid_maps.month,
    line_origins.origin AS origin_cbg, visitors AS visitor_count
FROM valid_maps
LEFT JOIN line_origins USING (source_file, row_seq, origin_kind)
WHERE valid_maps.selected
