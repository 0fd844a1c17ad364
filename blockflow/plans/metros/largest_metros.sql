-- uses: eligible_counties
SELECT msa, CAST(coalesce(sum(pop), 0) AS BIGINT) AS pop
FROM msa_pop
WHERE msa IN (SELECT cbsacode FROM eligible_counties)
GROUP BY msa
ORDER BY 2 DESC, msa
LIMIT 100
