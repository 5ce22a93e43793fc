-- uses: chain
SELECT height, hash, time, coalesce(len(tx), 0) AS n_tx FROM blocks WHERE height BETWEEN 0 AND 100000
