-- uses: chain, contents
SELECT * EXCLUDE (tx_index) FROM encoded_txs
