-- uses: chain, contents
SELECT height, tx_index, t.txid AS raw_txid, txid FROM block_txs
