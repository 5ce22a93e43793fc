-- uses: stored
SELECT max(clst_size) AS max_size, max(clst_num) AS max_num FROM size_counts
