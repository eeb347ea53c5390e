WITH forms AS (
    SELECT market, row_id, sim_no,
           unnest([sim_no, left(sim_no, -1)]) AS form, unnest(['exact', 'fallback']) AS kind
    FROM feeds
)
SELECT f.market, row_id, m.market AS known_in, f.sim_no, min(kind) AS match_kind
FROM forms f JOIN masters m ON m.sim_no = form AND form <> ''
GROUP BY f.market, row_id, m.market, f.sim_no
QUALIFY NOT bool_or(m.market = f.market) OVER (PARTITION BY f.market, row_id)
