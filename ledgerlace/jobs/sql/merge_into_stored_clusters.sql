-- uses: links_with_stored, closure
SELECT id, c.component, min(s.component) OVER (PARTITION BY c.component) AS stored_component,
       s.component IS NULL AS is_new
FROM clusters c LEFT JOIN served s USING (id)
