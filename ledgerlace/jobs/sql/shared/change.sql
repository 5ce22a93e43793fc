-- uses: ledger
fresh AS (
  SELECT * FROM outs WHERE address IS NOT NULL
  QUALIFY height = min(height) OVER (PARTITION BY address)
),
change AS (
  SELECT txid, n, address, value_sat FROM fresh
  WHERE txid IN (SELECT txid FROM outs GROUP BY txid HAVING count(*) >= 2)
    AND txid IN (SELECT txid FROM spends)
    AND txid NOT IN (SELECT txid FROM spends JOIN outs USING (txid, address))
  QUALIFY count(*) OVER (PARTITION BY txid) = 1
)
