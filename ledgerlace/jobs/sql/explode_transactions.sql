-- uses: chain, contents
SELECT height, tx_index, hash AS block_hash, time, txid, t.size AS tx_size, t.vsize AS tx_vsize,
       coalesce(len(t.vin), 0) AS n_inputs, coalesce(len(t.vout), 0) AS n_outputs,
       coalesce(list_count([i.coinbase FOR i IN t.vin]), 0) > 0 AS is_coinbase
FROM block_txs
