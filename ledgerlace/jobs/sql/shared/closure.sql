-- The smallest id that shared links connect to each id of memberships (scope, link, id).
stars AS (
  SELECT DISTINCT scope, id, min(id) OVER (PARTITION BY scope, link) AS centre FROM memberships
),
neighbours AS (
  SELECT scope, id, centre AS peer FROM stars UNION SELECT scope, centre, id FROM stars
),
closure (scope, id, component) USING KEY (scope, id) AS (
  SELECT DISTINCT scope, id, id FROM stars
  UNION ALL
  SELECT n.scope, n.peer, min(c.component)
  FROM closure c
  JOIN neighbours n ON n.scope = c.scope AND n.id = c.id
  JOIN recurring.closure held ON held.scope = n.scope AND held.id = n.peer
  WHERE c.component < held.component
  GROUP BY n.scope, n.peer
),
clusters AS (SELECT id, component FROM closure)
