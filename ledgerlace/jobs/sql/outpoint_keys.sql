SELECT DISTINCT txid, vin_index, prev_txid || '-' || prev_n AS outpoint FROM tx_inputs
