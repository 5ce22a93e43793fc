-- uses: ledger
SELECT txid, count(*) AS n_dormant, sum(value_sat)::BIGINT AS value_sat,
       max(time - paid_at) // 86400 AS max_age_days
FROM resolved WHERE time - paid_at >= 90 * 86400 GROUP BY txid
