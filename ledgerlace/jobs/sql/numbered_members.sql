-- uses: stored
SELECT component, row_number() OVER (PARTITION BY component ORDER BY id) AS number, id AS address
FROM members
