-- uses: stored_rows, flat_entries, closure
SELECT * FROM clusters
