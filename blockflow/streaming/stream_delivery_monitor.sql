-- uses: pattern_lines
SELECT
    CAST(landed_at AS DATE) AS landed_on, month, count(DISTINCT source_file) AS n_files, count(*) AS n_rows,
    count(*) FILTER (naics_code IS NULL OR poi_cbg IS NULL OR visitor_home_cbgs IS NULL) AS n_incomplete,
    CAST(landed_at AS DATE) >= month + INTERVAL 2 MONTH AS late
FROM pattern_lines
WHERE selected
GROUP BY ALL
