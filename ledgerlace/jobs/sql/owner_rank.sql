-- uses: owners
WITH RECURSIVE shares AS (
  SELECT src, dst, value_sat / sum(value_sat) OVER (PARTITION BY src) AS share
  FROM flows WHERE value_sat > 0
),
ranked AS (
  SELECT owner, owner IN (SELECT src FROM shares) AS pays, count(*) OVER () AS n
  FROM (SELECT src AS owner FROM shares UNION SELECT dst FROM shares)
),
scores AS (
  SELECT 0 AS step, owner, pays, n, 1 / n AS score FROM ranked
  UNION ALL
  SELECT step + 1, owner, pays, n,
         0.15::DOUBLE / n + 0.85 * (coalesce(handed, 0) + sum(if(pays, 0, score)) OVER () / n)
  FROM scores LEFT JOIN (
    SELECT dst, sum(share * score) AS handed FROM scores JOIN shares ON src = owner GROUP BY dst
  ) ON dst = owner
  WHERE step < 20
)
SELECT owner, score FROM scores WHERE step = 20
