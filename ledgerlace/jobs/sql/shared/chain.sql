blocks AS (
  SELECT * FROM chain_blocks
  QUALIFY row_number() OVER (PARTITION BY height ORDER BY confirmations DESC, hash) = 1
)
