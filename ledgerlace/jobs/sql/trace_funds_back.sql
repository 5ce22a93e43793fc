-- uses: ledger, tags
WITH RECURSIVE marked AS (
  SELECT outs.*, nullif(category, 'personal') AS category FROM outs LEFT JOIN tags USING (address)
),
trail AS (
  SELECT case_id, txid, n, 0::BIGINT AS step, false AS stops FROM watchlist JOIN outs USING (address)
  UNION
  SELECT case_id, o.txid, o.n, step + 1, o.category IS NOT NULL
  FROM trail t JOIN ins i ON i.txid = t.txid JOIN marked o ON i.prev_txid = o.txid AND i.prev_n = o.n
  WHERE step < 6 AND NOT stops
)
SELECT case_id, category, min(step) AS hops, count(*) AS n_outputs,
       sum(value_sat)::BIGINT AS value_sat
FROM (SELECT case_id, txid, n, min(step) AS step FROM trail GROUP BY ALL) JOIN marked USING (txid, n)
WHERE step > 0 AND category IS NOT NULL GROUP BY ALL
