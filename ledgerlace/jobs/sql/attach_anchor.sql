-- uses: ledger
SELECT txid, vin_index, address, min(address) OVER (PARTITION BY txid) AS anchor FROM resolved
