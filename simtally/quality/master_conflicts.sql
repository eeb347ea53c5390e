SELECT
    market,
    sim_no,
    count(*) AS master_rows,
    count(DISTINCT [country]) AS countries,
    count(DISTINCT is_vcas) = 2 AS segment_conflict,
    (SELECT count(*) FROM feeds f WHERE f.market = m.market AND f.sim_no = m.sim_no) AS feed_rows
FROM masters m
WHERE sim_no IS NOT NULL
GROUP BY market, sim_no
HAVING count(*) > 1
