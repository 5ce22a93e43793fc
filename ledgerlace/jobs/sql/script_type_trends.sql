-- uses: chain, contents
SELECT *, n_outputs / sum(n_outputs) OVER (PARTITION BY month) AS share FROM (
  SELECT date_trunc('month', make_timestamp(time * 1000000))::DATE AS month,
         coalesce(script_type, 'unknown') AS script_type, count(*) AS n_outputs,
         count(*) FILTER (n_listed = 0) AS n_no_address,
         coalesce(sum(value_sat), 0)::BIGINT AS value_sat
  FROM block_outputs GROUP BY ALL
)
