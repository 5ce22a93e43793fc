-- uses: ledger
SELECT DISTINCT address AS id FROM spends
