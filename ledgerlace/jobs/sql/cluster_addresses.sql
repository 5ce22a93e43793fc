-- uses: spend_links, closure
SELECT * FROM clusters
