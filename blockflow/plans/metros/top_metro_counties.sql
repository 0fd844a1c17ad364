-- uses: eligible_counties, largest_metros
SELECT cbsacode, countyfips, msa, pop FROM eligible_counties JOIN largest_metros ON cbsacode = msa
