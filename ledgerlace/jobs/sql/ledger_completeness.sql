-- uses: ledger
SELECT height, max(ntx) AS announced, count(DISTINCT txid) AS txs_in,
       count(DISTINCT paying_txid) AS txs_out, count(coinbase) AS n_coinbase,
       count(txid) FILTER (coinbase IS NULL AND value_sat IS NULL) AS n_unresolved,
       count(value_sat) FILTER (coinbase IS NULL AND address IS NULL) AS n_no_address,
       count(address) FILTER (coinbase IS NULL) AS n_addressed
FROM (SELECT * FROM resolved UNION ALL BY NAME SELECT height, txid AS paying_txid FROM outs)
GROUP BY height
