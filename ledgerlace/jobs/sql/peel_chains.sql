-- uses: ledger
WITH RECURSIVE steps AS (
  SELECT * FROM (
    SELECT txid, any_value(prev_txid) AS prev_txid, any_value(prev_n) AS prev_n
    FROM ins GROUP BY txid HAVING count(*) = 1 AND count(coinbase) = 0
  ) JOIN (
    SELECT txid, arg_max(n, value_sat) AS larger, min(value_sat) AS peeled_sat,
           first(address ORDER BY value_sat) AS peeled_address
    FROM outs GROUP BY txid HAVING count(*) = 2 AND count(DISTINCT value_sat) = 2
  ) USING (txid)
),
follows AS (
  SELECT a.txid, min(b.txid) AS next_txid
  FROM steps a JOIN steps b ON b.prev_txid = a.txid AND b.prev_n = a.larger GROUP BY a.txid
),
chains AS (
  SELECT txid, txid AS chain, 1::BIGINT AS position
  FROM steps WHERE txid NOT IN (SELECT next_txid FROM follows)
  UNION ALL
  SELECT next_txid, chain, position + 1 FROM chains JOIN follows USING (txid)
)
SELECT txid, chain, position, count(*) OVER (PARTITION BY chain) AS chain_length,
       peeled_sat, peeled_address
FROM chains JOIN steps USING (txid) QUALIFY chain_length >= 5
