-- uses: place_counts_by_block_group
SELECT * FROM place_counts_by_block_group
