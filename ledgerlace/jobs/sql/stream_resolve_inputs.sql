-- uses: ledger
SELECT txid, vin_index, height, value_sat, address FROM resolved WHERE value_sat IS NOT NULL
