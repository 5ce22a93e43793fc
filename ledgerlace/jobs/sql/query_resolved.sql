-- uses: ledger
SELECT address AS id, count(*) AS n_inputs, count(DISTINCT txid) AS n_txs,
       sum(value_sat)::BIGINT AS spent_sat
FROM resolved WHERE address IS NOT NULL GROUP BY address
