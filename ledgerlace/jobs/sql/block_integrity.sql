-- uses: chain, contents
SELECT b.height, b.hash,
       CASE WHEN parent.height IS NULL THEN 'no_parent'
            WHEN b.previousblockhash = parent.hash THEN 'ok' ELSE 'broken' END AS link,
       coalesce(len(b.tx), 0) AS n_tx, b.ntx = n_tx AS count_ok,
       b.height IN (SELECT height FROM block_inputs WHERE coinbase IS NOT NULL
                    GROUP BY height HAVING max(tx_index) = 0) AS coinbase_ok
FROM blocks b LEFT JOIN blocks parent ON parent.height = b.height - 1
