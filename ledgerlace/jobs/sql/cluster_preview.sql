-- uses: stored
SELECT * FROM members ORDER BY id, component LIMIT 100
