ins AS (SELECT DISTINCT * FROM tx_inputs),
outs AS (SELECT DISTINCT * FROM tx_outputs),
resolved AS (
  SELECT i.*, o.value_sat, o.address, o.time AS paid_at
  FROM ins i LEFT JOIN outs o ON i.prev_txid = o.txid AND i.prev_n = o.n
),
spends AS (SELECT DISTINCT txid, address FROM resolved WHERE address IS NOT NULL),
coins AS (
  SELECT o.*, min(i.height) AS first_spent, max(i.height) AS last_spent
  FROM outs o LEFT JOIN ins i ON i.prev_txid = o.txid AND i.prev_n = o.n
  GROUP BY ALL
)
