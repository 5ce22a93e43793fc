-- uses: ledger
SELECT * EXCLUDE (paid_at) FROM resolved
