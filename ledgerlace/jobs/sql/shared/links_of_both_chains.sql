-- uses: ledger, chain, contents
memberships AS (
  SELECT 0 AS scope, 'a' || txid AS link, address AS id FROM spends
  UNION
  SELECT 0, 'b' || i.txid, o.address
  FROM block_inputs i JOIN block_outputs o ON i.prev_txid = o.txid AND i.prev_n = o.n
  WHERE i.txid IS NOT NULL AND o.address IS NOT NULL
)
