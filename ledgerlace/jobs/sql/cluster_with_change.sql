-- uses: links_with_change, closure
SELECT * FROM clusters
