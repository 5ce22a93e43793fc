-- uses: stored
SELECT * FROM size_counts
