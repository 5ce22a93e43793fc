-- uses: stored_rows, flat_entries
SELECT DISTINCT txid, height, vout_index, try_cast(n AS BIGINT) AS n,
       try_cast(try_cast(amount AS DECIMAL(27, 8)) * 100000000 AS BIGINT) AS value_sat,
       address, addresses_aligned
FROM flat_outputs
