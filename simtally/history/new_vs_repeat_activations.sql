WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY market, sim_no, activation_date) AS copy_no,
        min(activation_date) OVER (PARTITION BY market, sim_no) AS first_date
    FROM histories
    WHERE activation_date IS NOT NULL
)
SELECT
    market,
    date_trunc('month', activation_date)::DATE AS month_start,
    count(*) AS gross_rows,
    count(*) FILTER (sim_no IS NULL OR sim_no = '') AS unidentified_rows,
    count(*) FILTER (sim_no <> '' AND copy_no = 1 AND activation_date = first_date) AS new_sims,
    count(*) FILTER (sim_no <> '' AND copy_no = 1 AND activation_date > first_date)
        AS reactivations,
    count(*) FILTER (sim_no <> '' AND copy_no > 1) AS duplicate_rows
FROM numbered
GROUP BY ALL
