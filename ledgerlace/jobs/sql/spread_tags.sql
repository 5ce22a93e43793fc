-- uses: spend_links, closure, tags
SELECT id, component, category, votes, n_voters FROM clusters JOIN (
  SELECT component, category, count(*) AS votes,
         (sum(count(*)) OVER (PARTITION BY component))::BIGINT AS n_voters
  FROM clusters JOIN tags ON address = id WHERE category IS NOT NULL GROUP BY component, category
  QUALIFY row_number() OVER (PARTITION BY component ORDER BY count(*) DESC, category) = 1
) USING (component)
