WITH recipients AS (
  SELECT txid, address, count(*) OVER (PARTITION BY txid) AS size
  FROM (SELECT DISTINCT txid, address FROM tx_outputs WHERE address IS NOT NULL)
  QUALIFY size >= 5
)
SELECT a.txid AS txid_a, b.txid AS txid_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS similarity
FROM recipients a JOIN recipients b ON a.address = b.address AND a.txid < b.txid
GROUP BY a.txid, b.txid, a.size, b.size HAVING similarity >= 0.5
