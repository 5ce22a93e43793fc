-- uses: listed_owners
SELECT case_id, owner, n_listed, coalesce(n_addresses, 1) AS n_addresses,
       coalesce(received, 0)::BIGINT AS received_sat, coalesce(held, 0)::BIGINT AS balance_sat,
       count(*) OVER (PARTITION BY owner) - 1 AS n_other_cases
FROM (SELECT case_id, owner, count(*) AS n_listed FROM listed_owners GROUP BY ALL)
LEFT JOIN (
  SELECT owner, count(DISTINCT address) AS n_addresses, sum(value_sat) AS received,
         sum(value_sat) FILTER (first_spent IS NULL) AS held
  FROM owned_coins GROUP BY owner
) USING (owner)
