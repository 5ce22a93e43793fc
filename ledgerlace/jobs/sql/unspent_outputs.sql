-- uses: ledger
SELECT txid, n, height, value_sat, address FROM coins WHERE first_spent IS NULL
