-- uses: place_lines
WITH monthly AS (
    SELECT * FROM place_lines
    WHERE month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY place_id, month ORDER BY landed_at DESC, source_file DESC, row_seq DESC) = 1
), starts AS (
    SELECT * FROM monthly
    WINDOW in_time AS (PARTITION BY place_id ORDER BY month)
    QUALIFY row_number() OVER in_time = 1
        OR location_name IS DISTINCT FROM lag(location_name) OVER in_time
        OR naics_code IS DISTINCT FROM lag(naics_code) OVER in_time
        OR longitude IS DISTINCT FROM lag(longitude) OVER in_time
        OR latitude IS DISTINCT FROM lag(latitude) OVER in_time
)
SELECT
    place_id, month AS valid_from, lead(month) OVER (PARTITION BY place_id ORDER BY month) AS valid_to,
    location_name, naics_code, longitude, latitude
FROM starts
