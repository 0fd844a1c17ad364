-- uses: valid_maps
SELECT *, CASE WHEN regexp_full_match(key, '\d{1,12}(\.0)?') THEN lpad(split_part(key, '.', 1), 12, '0') END AS origin
FROM (
    SELECT
        * EXCLUDE (keys, counts),
        unnest(keys) AS key, CAST(unnest(counts) AS BIGINT) AS visitors, generate_subscripts(keys, 1) AS nth
    FROM valid_maps
)
