-- uses: edges
SELECT * FROM edges
