-- uses: ledger
SELECT address, count(*) AS n_received, sum(value_sat)::BIGINT AS received_sat,
       count(first_spent) AS n_spent,
       coalesce(sum(value_sat) FILTER (first_spent IS NOT NULL), 0)::BIGINT AS spent_sat,
       received_sat - spent_sat AS balance_sat,
       least(min(height), min(first_spent)) AS first_height,
       greatest(max(height), max(last_spent)) AS last_height
FROM coins WHERE address IS NOT NULL GROUP BY address
