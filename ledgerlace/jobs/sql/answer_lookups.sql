-- uses: stored
SELECT DISTINCT request_id, input_addr, component, coalesce(clst_size, 0) AS n_addresses
FROM explorer_requests LEFT JOIN served ON id = input_addr LEFT JOIN sizes USING (component)
