members AS (SELECT DISTINCT id, component FROM stored_clusters WHERE id IS NOT NULL),
served AS (SELECT id, min(component) AS component FROM members GROUP BY id),
sizes AS (SELECT component, count(*) AS clst_size FROM members GROUP BY component),
size_counts AS (SELECT clst_size, count(*) AS clst_num FROM sizes GROUP BY clst_size)
