-- uses: latest_uploads, contents
memberships AS (
  SELECT DISTINCT 0 AS scope, i.txid AS link, o.address AS id
  FROM block_inputs i JOIN block_outputs o ON o.txid = i.prev_txid AND o.n = i.prev_n
  WHERE i.txid IS NOT NULL AND o.address IS NOT NULL
)
