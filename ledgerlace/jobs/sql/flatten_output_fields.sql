-- uses: chain, contents
SELECT height, tx_index, txid, vout_value, vout_n, vout_addresses FROM encoded_txs
