-- uses: latest_uploads, contents
flat_rows AS (SELECT * FROM flat_txs UNION ALL BY NAME SELECT * FROM encoded_txs)
