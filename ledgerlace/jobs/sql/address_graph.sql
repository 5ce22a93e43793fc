-- uses: edges
SELECT DISTINCT address AS id, dst FROM spends LEFT JOIN edges ON src = address
