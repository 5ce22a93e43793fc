flat_rows AS (SELECT * FROM flat_txs)
