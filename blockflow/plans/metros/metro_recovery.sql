-- uses: intra_metro_flows
SELECT
    *,
    CASE WHEN recovery IS NOT NULL THEN
        CAST(rank() OVER (PARTITION BY category, month_of_year ORDER BY recovery DESC NULLS LAST) AS INTEGER)
    END AS recovery_rank
FROM (
    SELECT
        msa, category, CAST(month(month) AS INTEGER) AS month_of_year,
        CAST(sum(if(year(month) = 2019, visitor_count, 0)) AS BIGINT) AS visitors_2019,
        CAST(sum(if(year(month) = 2024, visitor_count, 0)) AS BIGINT) AS visitors_2024,
        visitors_2024 / nullif(visitors_2019, 0) AS recovery
    FROM intra_metro_flows
    WHERE year(month) IN (2019, 2024)
    GROUP BY msa, category, month_of_year
)
