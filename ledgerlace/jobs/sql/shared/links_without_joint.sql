-- uses: joint
memberships AS (
  SELECT 0 AS scope, if(txid IN (SELECT txid FROM joint), 'a' || address, 't' || txid) AS link,
         address AS id
  FROM spends
)
