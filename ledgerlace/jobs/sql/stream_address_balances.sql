-- uses: ledger
SELECT address, count(*) AS n_coins, sum(value_sat)::BIGINT AS balance_sat
FROM coins WHERE address IS NOT NULL AND first_spent IS NULL GROUP BY address
