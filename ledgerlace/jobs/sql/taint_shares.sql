-- uses: ledger
WITH RECURSIVE taint AS (
  SELECT 0 AS step, txid, n, address, value_sat, watched, watched::DOUBLE AS share
  FROM (SELECT *, (address IN (SELECT address FROM watchlist)) IS TRUE AS watched FROM outs)
  UNION ALL
  SELECT step + 1, txid, n, address, value_sat, watched, if(watched, 1, coalesce(mean, 0))
  FROM taint LEFT JOIN (
    SELECT i.txid, sum(share * value_sat) / sum(value_sat) AS mean
    FROM ins i JOIN taint t ON i.prev_txid = t.txid AND i.prev_n = t.n
    WHERE value_sat > 0 GROUP BY i.txid
  ) USING (txid)
  WHERE step < 6
)
SELECT txid, n, address, share, share * value_sat AS tainted_sat
FROM taint WHERE step = 6 AND share > 0
