-- uses: current_places
SELECT place_id, location_name, naics_code, longitude, latitude, source_file, month FROM current_places
