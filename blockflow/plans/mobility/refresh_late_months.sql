-- uses: monthly_od_home, pattern_lines
SELECT
    *,
    month IN (
        SELECT month FROM pattern_lines WHERE selected AND month IS NOT NULL AND landed_at >= TIMESTAMP '2024-06-15'
    ) AS refreshed
FROM monthly_od_home
