-- Every foot-traffic line with missing cells as null, and its month, category and padded destination.
-- uses: missing_tokens, prefix_categories
SELECT
    source_file, row_seq, landed_at, place_id, raw_visitor_counts, category,
    contains(source_file, 'Foot') AS selected,
    TRY_CAST(regexp_extract(source_file, '\d{4}-\d{2}-01') AS DATE) AS month,
    CASE WHEN regexp_full_match(poi_cbg, '\d{1,12}(\.0)?') THEN lpad(split_part(poi_cbg, '.', 1), 12, '0') END
        AS destination,
    CASE WHEN naics_code NOT IN (FROM missing_tokens) THEN naics_code END AS naics_code,
    CASE WHEN poi_cbg NOT IN (FROM missing_tokens) THEN poi_cbg END AS poi_cbg,
    CASE WHEN visitor_home_cbgs NOT IN (FROM missing_tokens) THEN visitor_home_cbgs END AS visitor_home_cbgs,
    CASE WHEN visitor_daytime_cbgs NOT IN (FROM missing_tokens) THEN visitor_daytime_cbgs END AS visitor_daytime_cbgs
FROM patterns
LEFT JOIN prefix_categories ON left(naics_code, 3) = prefix
