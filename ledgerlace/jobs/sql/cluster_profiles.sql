-- uses: owners
SELECT *, row_number() OVER (ORDER BY n_addresses DESC, component) AS size_rank FROM (
  SELECT component, count(DISTINCT address) AS n_addresses, n_txs,
         sum(value_sat)::BIGINT AS received_sat,
         coalesce(sum(value_sat) FILTER (first_spent IS NULL), 0)::BIGINT AS balance_sat,
         least(min(height), min(first_spent)) AS first_height,
         greatest(max(height), max(last_spent)) AS last_height
  FROM owned_coins
  JOIN (SELECT component, count(*) AS n_txs FROM senders GROUP BY component) ON component = owner
  GROUP BY component, n_txs
)
