-- uses: stored
SELECT * FROM members ORDER BY component, id LIMIT 1000
