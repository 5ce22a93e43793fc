-- uses: ledger, stored
memberships AS (
  SELECT 0 AS scope, 't' || txid AS link, address AS id FROM spends
  UNION SELECT 0, 'c' || component, id FROM members
)
