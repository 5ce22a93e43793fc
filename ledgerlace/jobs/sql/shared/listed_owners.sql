-- uses: owners
listed_owners AS (
  SELECT DISTINCT case_id, address, coalesce(component, address) AS owner
  FROM watchlist LEFT JOIN clusters ON id = address
  WHERE address IS NOT NULL
)
