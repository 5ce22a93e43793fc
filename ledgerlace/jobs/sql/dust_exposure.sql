-- uses: ledger
WITH dust AS (SELECT * FROM coins WHERE address IS NOT NULL AND value_sat BETWEEN 1 AND 546),
exposed AS (
  SELECT d.txid, s.address
  FROM dust d JOIN ins i ON i.prev_txid = d.txid AND i.prev_n = d.n JOIN spends s ON s.txid = i.txid
  EXCEPT SELECT txid, address FROM dust
)
SELECT txid, count(DISTINCT address) AS n_targets, count(first_spent) AS n_spent,
       (SELECT count(*) FROM exposed WHERE exposed.txid = dust.txid) AS n_exposed
FROM dust GROUP BY txid HAVING n_targets >= 10
