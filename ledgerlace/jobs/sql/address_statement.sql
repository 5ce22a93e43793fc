-- uses: ledger
SELECT address, height, sum(credit)::BIGINT AS credit_sat, sum(debit)::BIGINT AS debit_sat,
       (sum(sum(credit - debit)) OVER (PARTITION BY address ORDER BY height))::BIGINT AS balance_sat
FROM (SELECT address, height, value_sat AS credit, 0 AS debit FROM coins
      UNION ALL
      SELECT address, first_spent, 0, value_sat FROM coins WHERE first_spent IS NOT NULL)
WHERE address IS NOT NULL GROUP BY address, height
