-- uses: change
SELECT * FROM change
