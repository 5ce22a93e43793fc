SELECT txid, count(*) AS n, count(DISTINCT hash) AS n_blocks
FROM flat_txs GROUP BY txid HAVING count(*) > 1
