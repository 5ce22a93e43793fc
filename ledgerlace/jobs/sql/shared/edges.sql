-- uses: ledger
edges AS (
  SELECT DISTINCT address AS src, min(address) OVER (PARTITION BY txid) AS dst
  FROM spends QUALIFY src <> dst
)
