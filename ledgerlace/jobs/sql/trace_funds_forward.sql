-- uses: ledger
WITH RECURSIVE trail AS (
  SELECT case_id, txid, n, 0::BIGINT AS step FROM watchlist JOIN outs USING (address)
  UNION
  SELECT case_id, o.txid, o.n, step + 1
  FROM trail t JOIN ins i ON i.prev_txid = t.txid AND i.prev_n = t.n JOIN outs o ON o.txid = i.txid
  WHERE step < 4
)
SELECT case_id, address, min(step) AS hops, count(*) AS n_outputs,
       sum(value_sat)::BIGINT AS value_sat
FROM (SELECT case_id, txid, n, min(step) AS step FROM trail GROUP BY ALL) JOIN outs USING (txid, n)
WHERE address IS NOT NULL GROUP BY ALL
