-- uses: chain, contents
SELECT *, prev_txid || '-' || prev_n AS outpoint FROM block_inputs
