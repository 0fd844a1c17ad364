-- uses: pattern_lines
SELECT
    source_file, month, strftime(month, '%m') AS month_label, count(*) AS n_lines, selected,
    coalesce(selected AND month(month) <= 5, false) AS in_home_flows,
    coalesce(selected AND month(month) = 1, false) AS in_daytime_flows,
    coalesce(selected AND month BETWEEN DATE '2024-01-01' AND DATE '2024-05-01', false) AS in_subscription
FROM pattern_lines
GROUP BY ALL
