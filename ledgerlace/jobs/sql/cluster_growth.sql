-- uses: links_by_month, closure
SELECT month, coalesce(sum(size), 0)::BIGINT AS n_addresses, count(size) AS n_clusters,
       count(*) FILTER (size = 1) AS n_single, coalesce(max(size), 0) AS max_size
FROM months
LEFT JOIN (SELECT scope, count(*) AS size FROM closure GROUP BY scope, component) ON scope = month
GROUP BY month
