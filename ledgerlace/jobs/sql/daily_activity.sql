WITH dated AS (
  SELECT *, make_timestamp(time * 1000000)::DATE AS day,
         min(day) OVER (PARTITION BY address) AS first_day
  FROM (SELECT DISTINCT * FROM tx_outputs)
)
SELECT *, (sum(n_new) OVER (ORDER BY day))::BIGINT AS n_known FROM (
  SELECT day, count(DISTINCT txid) AS n_txs, count(*) AS n_outputs,
         sum(value_sat)::BIGINT AS value_sat, count(DISTINCT address) AS n_addresses,
         count(DISTINCT address) FILTER (day = first_day) AS n_new
  FROM dated GROUP BY day
)
