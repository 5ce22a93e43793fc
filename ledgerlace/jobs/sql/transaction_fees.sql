-- uses: ledger
SELECT txid, in_sat, out_sat,
       if(status IN ('ok', 'overspent'), in_sat - out_sat, NULL) AS fee_sat, status
FROM (
  SELECT txid, coalesce(sum(value_sat), 0)::BIGINT AS in_sat,
         coalesce(sum(paid), 0)::BIGINT AS out_sat,
         CASE WHEN count(coinbase) > 0 THEN 'coinbase'
              WHEN count(vin_index) = 0 OR count(paid) = 0 OR count(value_sat) < count(vin_index)
                THEN 'incomplete'
              WHEN out_sat > in_sat THEN 'overspent' ELSE 'ok' END AS status
  FROM (SELECT * FROM resolved UNION ALL BY NAME SELECT txid, value_sat AS paid FROM outs)
  GROUP BY txid
)
