-- uses: uploads
SELECT field_path, count(DISTINCT delivery_id) AS n_deliveries,
       min(height) AS first_height, max(height) AS last_height
FROM document_nodes JOIN good_uploads USING (delivery_id)
WHERE parent_path IN (SELECT field_path FROM declared)
  AND field_path NOT IN (SELECT field_path FROM declared)
GROUP BY field_path
