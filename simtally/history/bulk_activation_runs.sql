WITH serials AS (
    SELECT DISTINCT
        market, activation_date,
        try_cast(regexp_extract(sim_no, '^(\d{18,19})\df?$', 1) AS HUGEINT) AS serial
    FROM histories
    WHERE activation_date IS NOT NULL AND serial IS NOT NULL
),
ranked AS (
    SELECT *, serial - rank() OVER (PARTITION BY market, activation_date ORDER BY serial) AS run
    FROM serials
)
SELECT
    market, activation_date,
    min(serial)::VARCHAR AS first_serial,
    max(serial)::VARCHAR AS last_serial,
    count(*) AS run_length
FROM ranked
GROUP BY market, activation_date, run
HAVING run_length >= 5
