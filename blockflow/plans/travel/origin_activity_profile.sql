-- uses: monthly_od_home
WITH shares AS (
    SELECT
        month, visitor_home_cbgs,
        sum(visitor_count) / sum(sum(visitor_count)) OVER (PARTITION BY month, visitor_home_cbgs) AS p
    FROM monthly_od_home
    GROUP BY month, visitor_home_cbgs, poi_cbg
), activities AS (
    SELECT
        month, visitor_home_cbgs,
        CAST(sum(if(category = 'Dining', visitor_count, 0)) AS BIGINT) AS dining,
        CAST(sum(if(category = 'Education', visitor_count, 0)) AS BIGINT) AS education,
        CAST(sum(if(category = 'Health', visitor_count, 0)) AS BIGINT) AS health,
        CAST(sum(if(category = 'Maintenance', visitor_count, 0)) AS BIGINT) AS maintenance,
        CAST(sum(if(category = 'Recreation', visitor_count, 0)) AS BIGINT) AS recreation
    FROM monthly_od_home
    GROUP BY ALL
)
SELECT *
FROM activities
JOIN (
    SELECT month, visitor_home_cbgs, count(*) AS n_destinations, sum(-p * ln(p)) AS destination_entropy
    FROM shares
    GROUP BY ALL
) USING (month, visitor_home_cbgs)
