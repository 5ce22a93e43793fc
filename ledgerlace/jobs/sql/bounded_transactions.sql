SELECT txid, height, time, ntx, vin_coinbase, vin_txid, vin_vout, vout_value, vout_n, vout_addresses
FROM flat_txs WHERE height <= 400000
ORDER BY height, txid, time, ntx NULLS FIRST, vin_coinbase, vin_txid, vin_vout, vout_value, vout_n,
         vout_addresses
LIMIT 5000000
