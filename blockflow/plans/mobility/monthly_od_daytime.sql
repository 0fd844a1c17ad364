-- uses: file_flows
SELECT
    month, CAST(origin AS BIGINT) || category || CAST(destination AS BIGINT) AS id,
    CAST(sum(visitors) AS BIGINT) AS visitor_count, destination AS poi_cbg, origin AS visitor_daytime_cbgs, category
FROM file_flows
WHERE origin_kind = 'daytime' AND origin IS NOT NULL AND month(month) = 1
GROUP BY ALL
