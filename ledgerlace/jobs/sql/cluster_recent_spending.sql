-- uses: links_in_range, closure
SELECT * FROM clusters
