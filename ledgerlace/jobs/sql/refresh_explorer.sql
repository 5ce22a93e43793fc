-- uses: links_with_stored, closure
WITH totals AS (
  SELECT c.component, count(*) AS n_addresses, count(*) - count(s.id) AS n_new,
         count(*) OVER (PARTITION BY count(*)) AS clst_num
  FROM clusters c LEFT JOIN served s ON s.id = c.id
  GROUP BY c.component
)
SELECT request_id, input_addr, component, coalesce(n_addresses, 0) AS n_addresses,
       coalesce(n_new, 0) AS n_new, coalesce(clst_num, 0) AS clst_num
FROM (SELECT DISTINCT request_id, input_addr FROM explorer_requests)
LEFT JOIN clusters ON id = input_addr
LEFT JOIN totals USING (component)
