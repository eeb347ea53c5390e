WITH changes AS (
    SELECT * FROM masters
    WHERE market <> 'EU' AND sim_no IS NOT NULL
    WINDOW loads AS (PARTITION BY market, sim_no ORDER BY load_seq)
    QUALIFY row_number() OVER loads = 1 OR country IS DISTINCT FROM lag(country) OVER loads
)
SELECT
    market, sim_no, (row_number() OVER loads)::INT AS version_no, country,
    load_seq AS from_seq, lead(load_seq) OVER loads AS to_seq
FROM changes
WINDOW loads AS (PARTITION BY market, sim_no ORDER BY load_seq)
