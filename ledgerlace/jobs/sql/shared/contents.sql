-- The transactions, inputs and outputs of a table named blocks.
listed_txs AS (
  SELECT * EXCLUDE (tx), generate_subscripts(tx, 1) - 1 AS tx_index, unnest(tx) AS t FROM blocks
),
block_txs AS (
  SELECT *, if(t.txid IN (repeat('d1', 32), repeat('d2', 32)), t.txid || '-' || height, t.txid) AS txid
  FROM listed_txs
),
block_inputs AS (
  SELECT height, tx_index, vin_index, txid, time, ntx,
         i.coinbase AS coinbase, i.txid AS prev_txid, i.vout AS prev_n
  FROM (SELECT * EXCLUDE (t), generate_subscripts(t.vin, 1) - 1 AS vin_index, unnest(t.vin) AS i
        FROM block_txs)
),
block_outputs AS (
  SELECT height, time, tx_index, vout_index, txid, o.n AS n,
         round(o.value * 100000000)::BIGINT AS value_sat,
         nullif(array_to_string(o.scriptpubkey.addresses, ' | '), '') AS address,
         o.scriptpubkey.type AS script_type,
         coalesce(len(o.scriptpubkey.addresses), 0) AS n_listed
  FROM (SELECT * EXCLUDE (t), generate_subscripts(t.vout, 1) - 1 AS vout_index, unnest(t.vout) AS o
        FROM block_txs)
),
encoded_txs AS (
  SELECT tx_index, txid, hash, height, bits, chainwork, confirmations, difficulty, mediantime,
         merkleroot, ntx AS ntx, nextblockhash, previousblockhash, size, strippedsize, time,
         version, versionhex AS versionhex, weight,
         concat(array_to_string([i.coinbase FOR i IN t.vin], ',')) AS vin_coinbase,
         concat(array_to_string([i.txid FOR i IN t.vin], ',')) AS vin_txid,
         concat(array_to_string([i.vout FOR i IN t.vin], ',')) AS vin_vout,
         concat(array_to_string([printf('%.8f', o.value) FOR o IN t.vout], ',')) AS vout_value,
         concat(array_to_string([o.n FOR o IN t.vout], ',')) AS vout_n,
         concat('[', array_to_string(
           [concat(array_to_string(o.scriptpubkey.addresses, ' | ')) FOR o IN t.vout], ', '
         ), ']') AS vout_addresses
  FROM block_txs
)
