-- uses: lookup_metro
WITH directed AS (
    SELECT month, category, bg_msa, poi_msa, CAST(sum(visitor_count) AS BIGINT) AS total
    FROM lookup_metro
    WHERE bg_msa <> poi_msa
    GROUP BY ALL
)
SELECT
    there.month, there.category, there.bg_msa AS origin_msa, there.poi_msa AS destination_msa,
    there.total AS visitor_count, coalesce(back.total, 0) AS reverse_count, visitor_count - reverse_count AS net_count
FROM directed AS there
LEFT JOIN directed AS back
    ON there.month = back.month AND there.category = back.category
    AND there.bg_msa = back.poi_msa AND there.poi_msa = back.bg_msa
