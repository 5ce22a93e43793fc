-- uses: block_totals
SELECT * FROM block_totals
