-- uses: lookup_metro, county_metro_lookup
WITH sides AS (
    SELECT month, category, visitor_count, bg_msa AS msa, if(bg_msa = poi_msa, 'internal', 'outbound') AS side
    FROM lookup_metro
    UNION ALL
    SELECT month, category, visitor_count, poi_msa, 'inbound' FROM lookup_metro WHERE bg_msa IS DISTINCT FROM poi_msa
)
SELECT
    month, msa, category,
    CAST(sum(if(side = 'internal', visitor_count, 0)) AS BIGINT) AS internal,
    CAST(sum(if(side = 'outbound', visitor_count, 0)) AS BIGINT) AS outbound,
    CAST(sum(if(side = 'inbound', visitor_count, 0)) AS BIGINT) AS inbound,
    internal / nullif(internal + outbound, 0) AS containment,
    CASE WHEN pop > 0 THEN internal * 1000 / pop END AS internal_per_1000
FROM sides
JOIN (SELECT DISTINCT msa, pop FROM county_metro_lookup) USING (msa)
GROUP BY month, msa, category, pop
