-- uses: latest_uploads, contents
SELECT * EXCLUDE (tx_index) FROM encoded_txs
