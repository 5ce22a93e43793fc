-- uses: spend_links, closure, stored
SELECT s.component AS stored_component, c.component, count(*) AS n_shared,
       CASE [count(*) OVER (PARTITION BY c.component) > 1, count(*) OVER (PARTITION BY s.component) > 1]
            WHEN [true, true] THEN 'mixed' WHEN [true, false] THEN 'merged'
            WHEN [false, true] THEN 'split' ELSE 'same' END AS relation
FROM clusters c JOIN served s USING (id) GROUP BY s.component, c.component
