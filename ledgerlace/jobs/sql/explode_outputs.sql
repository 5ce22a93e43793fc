-- uses: chain, contents
SELECT * EXCLUDE (time, n_listed), txid || '-' || n AS outpoint FROM block_outputs
