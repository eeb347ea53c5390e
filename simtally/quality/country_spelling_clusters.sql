WITH RECURSIVE spellings AS (
    SELECT country, lower(trimmed_country) AS name, count(*) AS master_rows
    FROM masters
    WHERE trimmed_country <> ''
    GROUP BY ALL
),
-- Each name without one of its characters. DuckDB's own edit distance counts bytes.
cuts AS (
    SELECT name, i, name[:i - 1] || name[i + 1:] AS rest
    FROM (SELECT DISTINCT name, unnest(generate_series(1, length(name))) AS i FROM spellings)
    WHERE length(name) >= 5
),
links(one, other) AS (
    SELECT a.name, b.name FROM cuts a JOIN cuts b USING (i, rest)
    UNION SELECT a.name, b.name FROM cuts a JOIN cuts b ON a.rest = b.name
    UNION SELECT a.name, b.name FROM cuts a JOIN cuts b ON a.name = b.rest
),
reach(name, other) AS (
    SELECT name, name FROM spellings
    UNION SELECT r.name, l.other FROM reach r JOIN links l ON l.one = r.other
)
SELECT
    s.country,
    s.master_rows,
    first(o.country ORDER BY o.master_rows DESC, o.country) AS suggested,
    count(*) AS cluster_size
FROM spellings s JOIN reach USING (name) JOIN spellings o ON o.name = other
GROUP BY s.country, s.master_rows
