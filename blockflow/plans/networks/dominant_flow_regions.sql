-- uses: study_links
WITH RECURSIVE links AS (
    FROM study_links WHERE msa IS NOT NULL
), nodes AS (
    SELECT geoid, CAST(sum(visitors) AS BIGINT) AS inflow
    FROM (SELECT destination AS geoid, visitors FROM links UNION ALL SELECT origin, 0 FROM links)
    GROUP BY geoid
), main AS (
    FROM links WHERE origin <> destination
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY visitors DESC, destination) = 1
), tree AS (
    SELECT own.geoid, own.inflow, CASE WHEN other.inflow > own.inflow THEN destination END AS parent
    FROM nodes AS own
    LEFT JOIN main ON origin = own.geoid
    LEFT JOIN nodes AS other ON other.geoid = destination
), descent AS (
    SELECT *, geoid AS centre, 0 AS depth FROM tree WHERE parent IS NULL
    UNION ALL
    SELECT tree.*, centre, depth + 1 FROM tree JOIN descent ON tree.parent = descent.geoid
)
SELECT * FROM descent
