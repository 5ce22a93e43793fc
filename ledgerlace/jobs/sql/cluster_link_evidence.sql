-- uses: ledger
WITH RECURSIVE pairs AS (
  SELECT a.address, b.address AS peer, txid FROM spends a JOIN spends b USING (txid)
),
trails (address, hops, via_address, via_txid) USING KEY (address) AS (
  SELECT DISTINCT address, 0::BIGINT, NULL::VARCHAR, NULL::VARCHAR
  FROM spends WHERE address IN (SELECT address FROM watchlist)
  UNION ALL
  SELECT p.peer, min(t.hops) + 1, min(t.address), min([t.address, p.txid])[2]
  FROM trails t JOIN pairs p ON p.address = t.address
  ANTI JOIN recurring.trails known ON known.address = p.peer
  GROUP BY p.peer
)
SELECT * FROM trails
