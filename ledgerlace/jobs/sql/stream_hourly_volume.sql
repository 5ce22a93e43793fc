SELECT floor(time / 3600)::BIGINT * 3600 AS hour_start, count(*) AS n_outputs,
       sum(value_sat)::BIGINT AS value_sat, max(value_sat) AS max_sat,
       count(*) - count(address) AS n_no_address
FROM (SELECT DISTINCT * FROM tx_outputs) GROUP BY hour_start
