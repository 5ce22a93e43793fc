WITH seats AS (
  SELECT DISTINCT * FROM (
    SELECT txid, n, address, value_sat, unnest(string_split(address, ' | ')) AS member
    FROM tx_outputs WHERE contains(address, ' | ')
  ) WHERE member <> ''
),
cosigners AS (
  SELECT a.member, count(DISTINCT b.member) - 1 AS n_cosigners
  FROM seats a JOIN seats b USING (txid, n) GROUP BY a.member
)
SELECT member, count(DISTINCT address) AS n_labels, count(*) AS n_outputs,
       sum(value_sat)::BIGINT AS value_sat, n_cosigners
FROM seats JOIN cosigners USING (member) GROUP BY ALL
