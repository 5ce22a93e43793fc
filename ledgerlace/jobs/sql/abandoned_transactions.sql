-- uses: chain
WITH fetched AS (SELECT DISTINCT height, hash, unnest(tx).txid AS txid FROM chain_blocks),
kept AS (SELECT height, unnest(tx).txid AS txid FROM blocks)
SELECT f.height, f.hash, f.txid, b.hash AS replaced_by,
       (SELECT min(height) FROM kept WHERE kept.txid = f.txid) AS kept_at
FROM fetched f JOIN blocks b ON f.height = b.height AND f.hash <> b.hash
WHERE f.txid IS NOT NULL
