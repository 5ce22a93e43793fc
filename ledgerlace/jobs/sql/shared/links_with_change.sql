-- uses: change
memberships AS (
  SELECT 0 AS scope, txid AS link, address AS id FROM spends
  UNION SELECT 0, txid, address FROM change
)
