-- uses: place_lines
SELECT * FROM place_lines
QUALIFY row_number() OVER (
    PARTITION BY place_id ORDER BY month DESC NULLS LAST, landed_at DESC, source_file DESC, row_seq DESC
) = 1
