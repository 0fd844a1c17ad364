-- uses: map_items, monthly_od_home
WITH last_counts AS (
    SELECT * FROM map_items
    WHERE origin_kind = 'home' AND selected AND month(month) <= 5 AND origin IS NOT NULL AND destination IS NOT NULL
        AND (category = 'Maintenance' OR naics_code LIKE '449%')
    QUALIFY row_number() OVER (PARTITION BY source_file, destination, key ORDER BY row_seq DESC, nth DESC) = 1
), corrected AS (
    SELECT month, origin AS visitor_home_cbgs, destination AS poi_cbg, CAST(sum(visitors) AS BIGINT) AS count_after
    FROM last_counts
    GROUP BY ALL
)
SELECT
    month, visitor_home_cbgs, poi_cbg, coalesce(visitor_count, 0) AS count_before, count_after,
    count_after - count_before AS difference
FROM corrected
LEFT JOIN (FROM monthly_od_home WHERE category = 'Maintenance') USING (month, visitor_home_cbgs, poi_cbg)
WHERE difference <> 0
