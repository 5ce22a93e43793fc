-- uses: sought
SELECT count(*) AS n_addresses FROM members JOIN sought USING (component)
