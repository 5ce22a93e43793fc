SELECT id, count(*) AS n_rows, count(DISTINCT component) AS n_components,
       min(component) AS served_component
FROM stored_clusters WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
