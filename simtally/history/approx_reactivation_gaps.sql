WITH gaps AS (
    SELECT market, activation_date - lag(activation_date) OVER card AS gap
    FROM (SELECT DISTINCT market, sim_no, activation_date FROM histories WHERE sim_no <> '')
    WINDOW card AS (PARTITION BY market, sim_no ORDER BY activation_date)
),
sorted AS (
    SELECT market, list(gap ORDER BY gap) AS gaps, unnest([25, 50, 75, 90, 99]) AS percentile_no
    FROM gaps
    WHERE gap IS NOT NULL
    GROUP BY market
)
SELECT
    market, percentile_no, len(gaps) AS gap_count,
    gaps[(gap_count * percentile_no + 99) // 100]::INT AS gap_days
FROM sorted
