-- uses: listed_owners
SELECT dst AS owner, (sum(value_sat) FILTER (watched))::BIGINT AS watched_sat,
       count(*) FILTER (watched) AS n_sources, sum(value_sat)::BIGINT AS received_sat,
       watched_sat / received_sat AS share
FROM (SELECT *, src IN (SELECT owner FROM listed_owners) AS watched FROM flows)
GROUP BY dst HAVING watched_sat > 0
