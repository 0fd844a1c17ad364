-- uses: eligible_counties, largest_metros
SELECT countyfips, msa, pop, count(*) OVER county AS n_lines, count(DISTINCT msa) OVER county AS n_metros
FROM eligible_counties
JOIN largest_metros ON cbsacode = msa
WHERE countyfips IS NOT NULL
WINDOW county AS (PARTITION BY countyfips)
QUALIFY row_seq = max(row_seq) OVER county
