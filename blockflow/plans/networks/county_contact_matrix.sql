-- uses: current_patterns, line_origins
WITH counties AS (
    SELECT
        place_id, month, left(origin, 5) AS county, sum(visitors) AS sent,
        sum(sum(visitors)) OVER (PARTITION BY place_id, month) AS total
    FROM line_origins
    SEMI JOIN (FROM current_patterns WHERE category IS NOT NULL) USING (source_file, row_seq)
    WHERE origin_kind = 'home' AND origin IS NOT NULL
    GROUP BY place_id, month, county
)
SELECT
    CAST(year(month) AS INTEGER) AS year, own.county, other.county AS other_county, count(*) AS n_records,
    sum(own.sent * other.sent / own.total) AS contacts
FROM counties AS own
JOIN counties AS other USING (place_id, month)
WHERE own.county <= other.county
GROUP BY ALL
