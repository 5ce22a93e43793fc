-- uses: links_without_joint, closure
SELECT * FROM clusters
