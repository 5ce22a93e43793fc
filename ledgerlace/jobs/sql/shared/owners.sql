-- uses: spend_links, closure
senders AS (SELECT DISTINCT txid, component FROM spends JOIN clusters ON id = address),
owned_coins AS (
  SELECT coins.*, coalesce(component, address) AS owner
  FROM coins LEFT JOIN clusters ON id = address
  WHERE address IS NOT NULL
),
flows AS (
  SELECT component AS src, owner AS dst, count(DISTINCT txid) AS n_txs,
         sum(value_sat)::BIGINT AS value_sat, min(time) AS first_time, max(time) AS last_time
  FROM owned_coins JOIN senders USING (txid)
  WHERE component <> owner
  GROUP BY ALL
)
