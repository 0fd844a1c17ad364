-- uses: current_patterns, line_origins
WITH origins AS (
    SELECT place_id, CAST(year(month) AS INTEGER) AS year, origin, sum(visitors) AS sent
    FROM line_origins
    SEMI JOIN current_patterns USING (source_file, row_seq)
    WHERE origin_kind = 'home' AND origin IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, 5 * (sum(sent) OVER (place ORDER BY sent DESC, origin) - sent) < 4 * sum(sent) OVER place AS needed
    FROM origins
    WINDOW place AS (PARTITION BY place_id, year)
)
SELECT
    place_id, year, count(*) AS n_origins, CAST(sum(sent) AS BIGINT) AS visitors,
    list(origin ORDER BY sent DESC, origin) FILTER (needed) AS trade_area,
    CAST(sum(sent) FILTER (needed) AS BIGINT) AS trade_area_visitors
FROM marked
GROUP BY place_id, year
