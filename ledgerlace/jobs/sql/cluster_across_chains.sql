-- uses: links_of_both_chains, closure
SELECT id, component, count(DISTINCT link[1]) AS n_chains
FROM clusters JOIN memberships USING (id) GROUP BY ALL
