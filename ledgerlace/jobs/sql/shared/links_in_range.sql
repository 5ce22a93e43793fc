-- uses: ledger
memberships AS (
  SELECT 0 AS scope, txid AS link, address AS id
  FROM resolved WHERE address IS NOT NULL AND height >= 400000
)
