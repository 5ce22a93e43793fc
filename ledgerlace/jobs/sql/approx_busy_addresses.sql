SELECT address, count(*) AS n_rows FROM tx_outputs WHERE address IS NOT NULL
GROUP BY address HAVING count(*) * 2000 >= (SELECT count(address) FROM tx_outputs)
