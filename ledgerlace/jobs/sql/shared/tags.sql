tags AS (
  SELECT * FROM address_tags QUALIFY tag_id = max(tag_id) OVER (PARTITION BY address)
)
