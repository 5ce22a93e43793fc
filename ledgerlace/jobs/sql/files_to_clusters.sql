-- uses: combined_rows, flat_entries, closure
SELECT *, count(*) OVER (PARTITION BY component) AS clst_size FROM clusters
