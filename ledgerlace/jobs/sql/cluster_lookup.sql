-- uses: sought
SELECT id AS address, component, row_number() OVER (ORDER BY id) AS number,
       count(*) OVER () AS n_addresses
FROM members JOIN sought USING (component)
