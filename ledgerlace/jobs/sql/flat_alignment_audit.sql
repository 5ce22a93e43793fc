-- uses: stored_rows, flat_entries
SELECT height,
       (SELECT count(DISTINCT txid) FROM flat_txs f WHERE f.height = l.height) AS n_txs,
       count(DISTINCT l.txid) AS n_misaligned, count(DISTINCT i.txid) AS n_spenders
FROM flat_lists l LEFT JOIN flat_inputs i ON i.prev_txid = l.txid AND i.prev_txid <> ''
WHERE len(ns) <> len(addresses)
GROUP BY height
