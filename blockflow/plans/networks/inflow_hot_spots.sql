-- uses: study_links, county_metro_lookup, block_group_adjacency
WITH members AS (
    SELECT geoid, lookup.msa, CAST(coalesce(sum(links.visitors), 0) AS BIGINT) AS visitors
    FROM block_groups
    JOIN county_metro_lookup AS lookup ON countyfips = left(geoid, 5)
    LEFT JOIN (FROM study_links WHERE msa IS NOT NULL) AS links ON destination = geoid
    GROUP BY ALL
), neighbourhoods AS (
    SELECT own.*, count(*) AS n_nearby, CAST(sum(other.visitors) AS BIGINT) AS nearby_visitors
    FROM members AS own
    JOIN (SELECT geoid, neighbour FROM block_group_adjacency UNION ALL SELECT geoid, geoid FROM members) USING (geoid)
    JOIN members AS other ON other.geoid = neighbour AND other.msa = own.msa
    GROUP BY ALL
)
SELECT
    neighbourhoods.*,
    CASE WHEN s > 0 AND n_nearby < n THEN
        (nearby_visitors - n_nearby * m) / (s * sqrt((n * n_nearby - n_nearby * n_nearby) / (n - 1)))
    END AS z_score,
    coalesce(z_score >= 1.96, false) AS hot
FROM neighbourhoods
JOIN (SELECT msa, count(*) AS n, avg(visitors) AS m, stddev_pop(visitors) AS s FROM members GROUP BY msa) USING (msa)
