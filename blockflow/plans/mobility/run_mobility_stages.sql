-- uses: od_home, monthly_od_home, intra_metro_flows, od_daytime, monthly_od_daytime
SELECT stage, month, count(*) AS n_rows, CAST(sum(visitor_count) AS BIGINT) AS visitors
FROM (
    SELECT 'od_home' AS stage, month, visitor_count FROM od_home
    UNION ALL SELECT 'monthly_od_home', month, visitor_count FROM monthly_od_home
    UNION ALL SELECT 'intra_metro_flows', month, visitor_count FROM intra_metro_flows
    UNION ALL SELECT 'od_daytime', month, visitor_count FROM od_daytime
    UNION ALL SELECT 'monthly_od_daytime', month, visitor_count FROM monthly_od_daytime
)
GROUP BY ALL
