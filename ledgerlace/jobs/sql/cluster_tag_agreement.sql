-- uses: spend_links, closure, tags
WITH judged AS (
  SELECT row_number() OVER (PARTITION BY component) - 1 AS in_cluster,
         row_number() OVER (PARTITION BY entity) - 1 AS in_entity,
         row_number() OVER (PARTITION BY component, entity) - 1 AS in_both
  FROM clusters JOIN tags ON address = id WHERE entity IS NOT NULL
)
SELECT count(*) AS n_addresses, coalesce(sum(in_cluster), 0)::BIGINT AS same_cluster,
       coalesce(sum(in_entity), 0)::BIGINT AS same_entity,
       coalesce(sum(in_both), 0)::BIGINT AS same_both,
       same_both / nullif(same_cluster, 0) AS pair_precision,
       same_both / nullif(same_entity, 0) AS pair_recall
FROM judged
