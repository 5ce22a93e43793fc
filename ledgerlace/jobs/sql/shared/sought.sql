-- uses: stored
sought AS (
  SELECT component FROM served WHERE id = (
    SELECT input_addr FROM explorer_requests WHERE input_addr IS NOT NULL
    GROUP BY input_addr ORDER BY count(DISTINCT request_id) DESC, input_addr LIMIT 1
  )
)
