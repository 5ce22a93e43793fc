-- uses: every_upload, contents
SELECT delivery_id, tx_index, hash, height, time, txid,
       coalesce(len(t.vin), 0) AS n_inputs, coalesce(len(t.vout), 0) AS n_outputs,
       coalesce(list_sum([round(o.value * 100000000)::BIGINT FOR o IN t.vout]), 0)::BIGINT AS value_sat
FROM block_txs
