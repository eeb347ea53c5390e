WITH listed AS (SELECT DISTINCT sim_no AS id FROM eu_cards WHERE sim_no <> ''),
unmatched AS (
    SELECT sim_no AS id FROM feeds WHERE market = 'EU' AND sim_no <> '' EXCEPT FROM listed
),
listed_cuts AS (
    SELECT id, i, id[:i - 1] || id[i + 1:] AS rest
    FROM (SELECT id, unnest(generate_series(1, length(id))) AS i FROM listed)
),
feed_cuts AS (
    SELECT id, i, id[:i - 1] || id[i + 1:] AS rest,
           id[:i - 1] || id[i + 1] || id[i] || id[i + 2:] AS swapped
    FROM (SELECT id, unnest(generate_series(1, length(id))) AS i FROM unmatched)
),
pairs(feed_sim_no, master_sim_no, edit_kind) AS (
    SELECT f.id, m.id, 'extra' FROM feed_cuts f JOIN listed m ON m.id = f.rest
    UNION SELECT f.id, m.id, 'missing' FROM unmatched f JOIN listed_cuts m ON m.rest = f.id
    UNION SELECT f.id, m.id, 'changed' FROM feed_cuts f JOIN listed_cuts m USING (i, rest)
    UNION SELECT f.id, m.id, 'swapped' FROM feed_cuts f JOIN listed m ON m.id = f.swapped
)
SELECT *, count(*) OVER (PARTITION BY feed_sim_no) AS candidates FROM pairs
