-- uses: stored
SELECT requested_at::DATE AS day, component, count(DISTINCT request_id) AS n_requests,
       count(DISTINCT input_addr) AS n_addresses
FROM explorer_requests LEFT JOIN served ON id = input_addr
WHERE input_addr IS NOT NULL GROUP BY ALL
