-- uses: eligible_counties
WITH ranked AS (
    SELECT
        later, msa, CAST(coalesce(sum(pop), 0) AS BIGINT) AS total,
        CAST(row_number() OVER (PARTITION BY later ORDER BY coalesce(sum(pop), 0) DESC, msa) AS INTEGER) AS place
    FROM (SELECT false AS later, msa, pop FROM msa_pop UNION ALL SELECT true, msa, pop FROM msa_pop_later)
    WHERE msa IN (SELECT cbsacode FROM eligible_counties)
    GROUP BY later, msa
)
SELECT
    msa, census.total AS pop, estimate.total AS pop_later, census.place AS pop_rank, estimate.place AS pop_rank_later,
    CASE
        WHEN census.place <= 100 AND estimate.place <= 100 THEN 'stays'
        WHEN census.place <= 100 THEN 'leaves'
        WHEN estimate.place <= 100 THEN 'enters'
        ELSE 'outside'
    END AS status
FROM (FROM ranked WHERE NOT later) AS census
FULL JOIN (FROM ranked WHERE later) AS estimate USING (msa)
