-- uses: latest_uploads
SELECT height, delivery_id, hash, previousblockhash, coalesce(len(tx), 0) AS n_tx,
       (SELECT count(DISTINCT hash) FROM good_uploads u WHERE u.height = b.height) AS n_versions
FROM blocks b
