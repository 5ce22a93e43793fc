-- uses: chain, contents
SELECT height, tx_index, txid, vin_coinbase, vin_txid, vin_vout FROM encoded_txs
