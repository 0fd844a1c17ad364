-- uses: intra_metro_flows
WITH earlier AS (
    SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, msa, category, id, true AS was FROM intra_metro_flows
), later AS (
    SELECT month, msa, category, id, true AS remains FROM intra_metro_flows
)
SELECT
    month, msa, category,
    count(*) FILTER (was AND remains) AS n_kept,
    count(*) FILTER (was IS NULL) AS n_new,
    count(*) FILTER (remains IS NULL) AS n_lost,
    n_kept / count(*) AS stability
FROM later
FULL JOIN earlier USING (month, msa, category, id)
WHERE month(month) BETWEEN 2 AND 5
GROUP BY month, msa, category
