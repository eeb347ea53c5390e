WITH RECURSIVE ids AS (
    SELECT market, sim_no FROM feeds WHERE sim_no <> ''
    UNION SELECT market, sim_no FROM masters WHERE sim_no <> ''
    UNION SELECT market, sim_no FROM histories WHERE sim_no <> ''
),
ancestors(market, sim_no, ancestor, steps) AS (
    SELECT market, sim_no, sim_no, 0 FROM ids
    UNION ALL
    SELECT a.market, a.sim_no, i.sim_no, steps + 1
    FROM ancestors a JOIN ids i ON i.market = a.market AND i.sim_no = left(ancestor, -1)
),
members AS (
    SELECT market, sim_no, arg_max(ancestor, steps) AS family_id, max(steps) AS link_steps
    FROM ancestors
    GROUP BY market, sim_no
)
SELECT
    market, sim_no, family_id,
    count(*) OVER (PARTITION BY market, family_id) AS family_size,
    link_steps
FROM members
QUALIFY family_size > 1
