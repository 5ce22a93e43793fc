-- uses: ledger
SELECT prev_txid, prev_n, count(*) AS n_inputs, count(DISTINCT txid) AS n_txs,
       first(txid ORDER BY height, txid) AS first_txid
FROM ins WHERE prev_txid IS NOT NULL AND prev_n IS NOT NULL
GROUP BY prev_txid, prev_n HAVING count(*) > 1
