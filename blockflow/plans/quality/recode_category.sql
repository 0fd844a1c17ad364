-- uses: pattern_lines, place_lines
SELECT
    dataset, left(naics_code, 3) AS prefix,
    coalesce(category, if(left(naics_code, 3) = '449', 'Matainance', left(naics_code, 3))) AS label,
    category IS NOT NULL AS kept, count(*) AS n_rows, count(DISTINCT place_id) AS n_places
FROM (
    SELECT 'patterns' AS dataset, naics_code, category, place_id FROM pattern_lines
    UNION ALL
    SELECT 'places', naics_code, category, place_id FROM place_lines
)
GROUP BY ALL
