-- uses: latest_uploads, contents
SELECT * FROM (
  SELECT height, txid, hash, confirmations, 'stored' AS origin
  FROM flat_txs WHERE height NOT IN (SELECT height FROM blocks)
  UNION ALL
  SELECT height, txid, hash, confirmations, 'delivered' FROM block_txs WHERE txid IS NOT NULL
) QUALIFY row_number() OVER (
  PARTITION BY height, txid ORDER BY confirmations DESC NULLS LAST, hash NULLS LAST) = 1
