-- uses: pattern_lines
SELECT * FROM pattern_lines
WHERE selected AND month IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY place_id, month ORDER BY landed_at DESC, source_file DESC, row_seq DESC) = 1
