-- uses: uploads
blocks AS (
  SELECT * FROM good_uploads QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY height)
)
