-- The home and daytime maps that are valid, with their keys and counts in written order, repeats included.
-- uses: pattern_lines
WITH texts AS (
    SELECT
        source_file, row_seq, place_id, month, selected, naics_code, category, destination,
        unnest(['home', 'daytime']) AS origin_kind,
        replace(unnest([visitor_home_cbgs, visitor_daytime_cbgs]), '''', '"') AS text
    FROM pattern_lines
), objects AS MATERIALIZED (
    SELECT * FROM texts
    WHERE json_valid(text) AND regexp_matches(text, '^\s*\{') AND NOT regexp_matches(text, ',\s*\}\s*$')
), decoded AS MATERIALIZED (
    SELECT * EXCLUDE (text), json_keys(text) AS keys, json_extract(text, '$.*') AS cells FROM objects
    WHERE len(list_filter(json_type(text, '$.*'), lambda kind: kind <> 'UBIGINT')) = 0
)
SELECT * EXCLUDE (cells), CAST(cells AS UBIGINT[]) AS counts
FROM decoded
WHERE len(counts) = 0 OR (list_min(counts) >= 1 AND list_max(counts) <= 2147483647)
