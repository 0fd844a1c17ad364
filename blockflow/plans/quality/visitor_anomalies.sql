-- uses: current_patterns
WITH counted AS (
    SELECT place_id, month, year(month) AS year, raw_visitor_counts AS visitors
    FROM current_patterns
    WHERE raw_visitor_counts > 0
)
SELECT
    place_id, month, visitors, median_visitors, visitors / median_visitors AS ratio,
    if(visitors > median_visitors, 'spike', 'drop') AS direction
FROM counted
JOIN (
    SELECT place_id, year, median(visitors) AS median_visitors FROM counted GROUP BY ALL HAVING count(*) >= 4
) USING (place_id, year)
WHERE visitors > 3 * median_visitors OR 3 * visitors < median_visitors
