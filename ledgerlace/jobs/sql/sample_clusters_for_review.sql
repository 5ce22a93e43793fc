-- uses: stored
SELECT component, clst_size, length(clst_size::VARCHAR) AS size_class,
       count(*) OVER (PARTITION BY size_class) AS class_clusters
FROM sizes
QUALIFY row_number() OVER (PARTITION BY size_class ORDER BY sha256(component::VARCHAR)) <= 25
