-- uses: chain, contents
SELECT height, tx_index, vout_index, address AS label FROM block_outputs
