-- uses: uploads
WITH paths AS (
  SELECT field_path, list_sort(list_distinct(list(CASE
    WHEN kind LIKE '%BIGINT' THEN if(try_cast(atom::VARCHAR AS BIGINT) IS NULL, 'double', 'long')
    WHEN kind <> 'NULL' THEN lower(kind) END))) AS kinds
  FROM (SELECT delivery_id, field_path, kind, atom FROM document_nodes
        UNION ALL
        SELECT delivery_id, field_path || '[]', 'NULL', NULL FROM document_nodes WHERE kind = 'ARRAY')
  WHERE field_path <> '' AND delivery_id IN (
    SELECT delivery_id FROM document_nodes WHERE field_path = 'height' AND kind <> 'NULL')
  GROUP BY field_path
),
leaves AS (SELECT * FROM paths WHERE kinds NOT IN (['object'], ['array']))
SELECT field_path,
       CASE WHEN kinds IN (['long'], ['boolean'], ['double'], ['double', 'long']) THEN kinds[1]
            ELSE 'string' END AS data_type
FROM leaves leaf
WHERE NOT EXISTS (
  SELECT 1 FROM leaves above
  WHERE starts_with(leaf.field_path, above.field_path || '.')
     OR starts_with(leaf.field_path, above.field_path || '[]'))
