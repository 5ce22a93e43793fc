-- uses: ledger
dated_inputs AS (
  SELECT *, date_trunc('month', make_timestamp(time * 1000000))::DATE AS month FROM resolved
),
months AS (SELECT DISTINCT month FROM dated_inputs),
memberships AS (
  SELECT months.month AS scope, txid AS link, address AS id
  FROM months JOIN dated_inputs ON dated_inputs.month <= months.month
  WHERE address IS NOT NULL
)
