-- uses: current_patterns
WITH counted AS (
    SELECT place_id, month, category, raw_visitor_counts AS total
    FROM current_patterns
    WHERE category IS NOT NULL AND raw_visitor_counts > 0
), earlier AS (
    SELECT place_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, category, total AS before FROM counted
), delivered AS (
    SELECT DISTINCT month, month - INTERVAL 1 MONTH IN (SELECT month FROM current_patterns) AS comparable
    FROM current_patterns
)
SELECT
    month, category, count(total) AS n_places,
    CASE WHEN comparable THEN count(*) - count(before) END AS n_entering,
    CASE WHEN comparable THEN count(*) - count(total) END AS n_leaving,
    CAST(coalesce(sum(total), 0) AS BIGINT) AS visitors,
    sum(total - before) / sum(before) FILTER (total IS NOT NULL) AS same_place_growth
FROM (SELECT * FROM counted FULL JOIN earlier USING (place_id, month, category))
JOIN delivered USING (month)
GROUP BY month, category, comparable
