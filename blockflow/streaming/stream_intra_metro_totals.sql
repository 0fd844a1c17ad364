-- uses: intra_metro_flows
SELECT month, msa, category, count(*) AS n_flows, CAST(sum(visitor_count) AS BIGINT) AS visitors
FROM intra_metro_flows
GROUP BY ALL
