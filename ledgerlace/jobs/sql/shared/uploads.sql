json_uploads AS (
  SELECT delivery_id, if(json_valid(body), body, 'null')::JSON AS doc FROM block_files
),
document_nodes AS (
  SELECT delivery_id, node.type AS kind, node.atom,
         regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g') AS field_path,
         regexp_replace(node.path[3:], '\[\d+\]', '[]', 'g') AS parent_path
  FROM json_uploads, json_tree(doc) node
),
declared AS (
  SELECT unnest(paths) AS field_path, kinds FROM (VALUES
    (['OBJECT'], ['', 'tx[]', 'tx[].vin[]', 'tx[].vin[].scriptSig', 'tx[].vout[]',
                  'tx[].vout[].scriptPubKey']),
    (['ARRAY'], ['tx', 'tx[].vin', 'tx[].vin[].txinwitness', 'tx[].vout',
                 'tx[].vout[].scriptPubKey.addresses']),
    (['BIGINT', 'UBIGINT', 'DOUBLE'], ['difficulty', 'tx[].vout[].value']),
    (['BIGINT', 'UBIGINT'], ['confirmations', 'height', 'mediantime', 'nTx', 'nonce', 'size',
      'strippedsize', 'time', 'version', 'weight', 'tx[].locktime', 'tx[].size', 'tx[].version',
      'tx[].vsize', 'tx[].weight', 'tx[].vin[].sequence', 'tx[].vin[].vout', 'tx[].vout[].n',
      'tx[].vout[].scriptPubKey.reqSigs']),
    (['VARCHAR'], ['bits', 'chainwork', 'hash', 'merkleroot', 'nextblockhash', 'previousblockhash',
      'versionHex', 'tx[].hash', 'tx[].hex', 'tx[].txid', 'tx[].vin[].coinbase', 'tx[].vin[].txid',
      'tx[].vin[].scriptSig.asm', 'tx[].vin[].scriptSig.hex', 'tx[].vin[].txinwitness[]',
      'tx[].vout[].scriptPubKey.addresses[]', 'tx[].vout[].scriptPubKey.asm',
      'tx[].vout[].scriptPubKey.hex', 'tx[].vout[].scriptPubKey.type'])
  ) AS by_kind (kinds, paths)
),
fitting_uploads AS (
  SELECT delivery_id, unnest(json_transform(doc, '{
    "hash": "VARCHAR", "height": "BIGINT", "bits": "VARCHAR", "chainwork": "VARCHAR",
    "confirmations": "BIGINT", "difficulty": "DOUBLE", "mediantime": "BIGINT",
    "merkleroot": "VARCHAR", "nTx": "BIGINT", "nextblockhash": "VARCHAR",
    "previousblockhash": "VARCHAR", "size": "BIGINT", "strippedsize": "BIGINT", "time": "BIGINT",
    "version": "BIGINT", "versionHex": "VARCHAR", "weight": "BIGINT",
    "tx": [{"txid": "VARCHAR",
            "vin": [{"coinbase": "VARCHAR", "txid": "VARCHAR", "vout": "BIGINT"}],
            "vout": [{"n": "BIGINT", "value": "DOUBLE",
                      "scriptPubKey": {"addresses": ["VARCHAR"], "type": "VARCHAR"}}]}]}'))
  FROM json_uploads
  WHERE json_type(doc) = 'OBJECT' AND delivery_id NOT IN (
    SELECT delivery_id FROM document_nodes JOIN declared USING (field_path)
    WHERE kind <> 'NULL' AND NOT list_contains(kinds, kind)
  )
),
good_uploads AS (SELECT * FROM fitting_uploads WHERE height IS NOT NULL)
