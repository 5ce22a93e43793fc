-- uses: chain, contents
block_totals AS (
  SELECT 'block' || height || '.json' AS file_name, height, hash, coalesce(len(tx), 0) AS n_tx,
         (SELECT count(*) FROM block_inputs i WHERE i.height = b.height) AS n_inputs,
         (SELECT count(*) FROM block_outputs o WHERE o.height = b.height) AS n_outputs,
         (SELECT coalesce(sum(value_sat), 0)::BIGINT FROM block_outputs o
          WHERE o.height = b.height) AS value_sat
  FROM blocks b
)
