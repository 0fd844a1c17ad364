-- uses: current_patterns, valid_maps, line_origins
WITH per_line AS (
    SELECT
        source_file, row_seq,
        sum(visitors) FILTER (origin IS NOT NULL) AS domestic,
        sum(visitors) FILTER (contains(key, 'CA')) AS abroad,
        sum(visitors) FILTER (origin IS NULL AND NOT contains(key, 'CA')) AS junk,
        count(origin) AS n_domestic, count(origin) FILTER (visitors = 4) AS n_at_floor
    FROM line_origins
    WHERE origin_kind = 'home'
    GROUP BY ALL
)
SELECT
    month, left(destination, 2) AS state, category, count(*) AS n_places,
    CAST(sum(raw_visitor_counts) AS BIGINT) AS raw_visitors,
    CAST(coalesce(sum(domestic), 0) AS BIGINT) AS domestic_visitors,
    CAST(coalesce(sum(abroad), 0) AS BIGINT) AS foreign_visitors,
    CAST(coalesce(sum(junk), 0) AS BIGINT) AS junk_visitors,
    domestic_visitors / raw_visitors AS coverage,
    sum(n_at_floor) / nullif(sum(n_domestic), 0) AS floor_share
FROM current_patterns
SEMI JOIN (FROM valid_maps WHERE origin_kind = 'home') USING (source_file, row_seq)
LEFT JOIN per_line USING (source_file, row_seq)
WHERE category IS NOT NULL AND destination IS NOT NULL AND raw_visitor_counts > 0
GROUP BY month, state, category
