-- uses: stored
WITH covered AS (
  SELECT case_id, address, added_at, true AS direct FROM watchlist
  UNION ALL
  SELECT case_id, m.id, added_at, false
  FROM watchlist JOIN served s ON s.id = address JOIN members m USING (component)
)
SELECT case_id, txid, n, address, time, value_sat, bool_or(direct) AS direct
FROM tx_outputs JOIN covered USING (address)
WHERE time * 1000000 >= epoch_us(added_at) GROUP BY ALL
