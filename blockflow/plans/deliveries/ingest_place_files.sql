-- uses: place_lines
SELECT source_file, row_seq, month, place_id, location_name, naics_code, longitude, latitude
FROM place_lines
WHERE month BETWEEN DATE '2024-01-01' AND DATE '2024-05-01'
