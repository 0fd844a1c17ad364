-- Every place line with missing cells as null, and its month and category.
-- NaN is found by its text, because DuckDB answers isnan from Parquet statistics, which leave NaN out.
-- uses: missing_tokens, prefix_categories
SELECT
    source_file, row_seq, landed_at, place_id, category,
    TRY_CAST(regexp_extract(source_file, '\d{4}-\d{2}-01') AS DATE) AS month,
    coalesce(concat(longitude, latitude) NOT LIKE '%nan%' AND abs(longitude) <= 180 AND abs(latitude) <= 90, false)
        AS usable_point,
    CASE WHEN location_name NOT IN (FROM missing_tokens) THEN location_name END AS location_name,
    CASE WHEN naics_code NOT IN (FROM missing_tokens) THEN naics_code END AS naics_code,
    CASE WHEN CAST(longitude AS VARCHAR) NOT LIKE '%nan' THEN longitude END AS longitude,
    CASE WHEN CAST(latitude AS VARCHAR) NOT LIKE '%nan' THEN latitude END AS latitude
FROM places
LEFT JOIN prefix_categories ON left(naics_code, 3) = prefix
