-- uses: monthly_od_home, monthly_od_home_summed
SELECT
    month, left(kept.poi_cbg, 5) AS county, kept.category, count(*) AS n_flows,
    count(*) FILTER (kept.visitor_count <> added.visitor_count) AS n_changed,
    CAST(sum(kept.visitor_count) AS BIGINT) AS last_visitors,
    CAST(sum(added.visitor_count) AS BIGINT) AS summed_visitors,
    (summed_visitors - last_visitors) / summed_visitors AS lost_share
FROM monthly_od_home AS kept
JOIN monthly_od_home_summed AS added USING (month, id)
GROUP BY month, county, kept.category
