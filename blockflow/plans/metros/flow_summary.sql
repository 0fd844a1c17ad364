-- uses: lookup_metro
SELECT
    month, count(*) AS n_input_flows, CAST(sum(visitor_count) AS BIGINT) AS input_visitors,
    count(DISTINCT poi_msa) FILTER (poi_msa = bg_msa) AS n_metros,
    count(*) FILTER (poi_msa = bg_msa) AS n_flows,
    CAST(sum(if(poi_msa = bg_msa, visitor_count, 0)) AS BIGINT) AS visitors
FROM lookup_metro
GROUP BY month
