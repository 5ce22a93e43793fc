-- uses: ledger
SELECT txid, min(address) AS anchor FROM spends GROUP BY txid
