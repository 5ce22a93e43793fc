-- The inputs, outputs and co-spending of a table named flat_rows.
flat_inputs AS (
  SELECT txid, unnest(string_split_regex(vin_txid, ',\s*')) AS prev_txid,
         unnest(string_split_regex(vin_vout, ',\s*')) AS prev_n
  FROM flat_rows
),
flat_lists AS (
  SELECT txid, height, string_split_regex(vout_n, ',\s*') AS ns,
         string_split_regex(vout_value, ',\s*') AS amounts,
         string_split_regex(translate(vout_addresses, '[]', ''), ',\s*') AS addresses
  FROM flat_rows
),
flat_outputs AS (
  SELECT * REPLACE (if(addresses_aligned, nullif(address, ''), NULL) AS address) FROM (
    SELECT txid, height, generate_subscripts(ns, 1) - 1 AS vout_index, unnest(ns) AS n,
           unnest(amounts) AS amount, unnest(addresses) AS address,
           len(ns) = len(addresses) AS addresses_aligned
    FROM flat_lists
  ) WHERE n <> ''
),
memberships AS (
  SELECT 0 AS scope, coalesce('t' || i.txid, 'a' || address) AS link, address AS id
  FROM flat_inputs i JOIN flat_outputs o ON i.prev_txid = o.txid AND i.prev_n = o.n
  WHERE address IS NOT NULL AND prev_txid <> ''
)
