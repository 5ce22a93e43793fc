-- uses: stored
SELECT * FROM members
