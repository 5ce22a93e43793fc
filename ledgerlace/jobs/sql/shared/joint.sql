-- uses: ledger
commonest_amounts AS (
  SELECT txid, count(*) AS n_equal, value_sat AS unit_sat
  FROM outs WHERE value_sat > 0 GROUP BY txid, value_sat
  QUALIFY row_number() OVER (PARTITION BY txid ORDER BY count(*) DESC, value_sat DESC) = 1
),
joint AS (
  SELECT * FROM commonest_amounts
  JOIN (SELECT txid, count(*) AS n_input_addresses FROM spends GROUP BY txid) USING (txid)
  JOIN (SELECT txid, count(*) AS n_outputs FROM outs GROUP BY txid) USING (txid)
  WHERE n_equal >= 3 AND n_input_addresses >= n_equal AND n_outputs <= 2 * n_equal
)
