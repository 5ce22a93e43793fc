-- uses: links_of_uploads, closure
SELECT id, component, count(*) AS n_txs FROM clusters JOIN memberships USING (id) GROUP BY id, component
