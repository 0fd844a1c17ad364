SELECT row_seq, cbsacode, printf('%02d%03d', fipsstatecode, fipscountycode) AS countyfips
FROM crosswalk
WHERE metropolitanmicropolitanstatis = 'Metropolitan Statistical Area'
    AND coalesce(fipsstatecode NOT IN (2, 15, 72), true)
    AND cbsacode IN (SELECT geoid FROM msa_boundaries)
