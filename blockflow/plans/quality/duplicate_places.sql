-- DuckDB counts edits in bytes, so each character beyond ASCII is first replaced by a control character of its own.
-- uses: current_places, close_places
WITH names AS (
    SELECT place_id, regexp_replace(lower(location_name), '[ \t\n\v\f\r]', '', 'g') AS name
    FROM current_places
    WHERE name <> ''
), pairs AS (
    SELECT
        a.place_id, other_id, a.name, b.name AS other_name,
        list_distinct(regexp_extract_all(a.name || b.name, '[^\x00-\x7f]')) AS wide,
        coalesce(array_to_string(wide, ''), '') AS wide_text,
        coalesce(array_to_string(list_transform(wide, lambda letter, i: chr(CAST(i AS INTEGER))), ''), '') AS narrow
    FROM close_places
    JOIN names AS a USING (place_id)
    JOIN names AS b ON b.place_id = other_id
    WHERE km <= 0.1 AND other_id < a.place_id AND abs(length(a.name) - length(b.name)) <= 2
)
SELECT place_id, min(other_id) AS duplicate_of, count(*) AS n_matches
FROM pairs
WHERE levenshtein(translate(name, wide_text, narrow), translate(other_name, wide_text, narrow)) <= 2
GROUP BY place_id
