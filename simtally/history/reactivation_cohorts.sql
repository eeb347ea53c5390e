WITH activations AS (
    SELECT *, date_trunc('month', min(activation_date) OVER (PARTITION BY market, sim_no))::DATE
                  AS cohort_month
    FROM histories
    WHERE activation_date IS NOT NULL AND sim_no <> ''
),
sizes AS (
    SELECT market, cohort_month, count(DISTINCT sim_no) AS cohort_size FROM activations GROUP BY ALL
)
SELECT
    market,
    cohort_month,
    date_diff('month', cohort_month, activation_date)::INT AS months_since,
    count(DISTINCT sim_no) AS active_sims,
    cohort_size,
    active_sims / cohort_size AS active_share
FROM activations JOIN sizes USING (market, cohort_month)
GROUP BY market, cohort_month, months_since, cohort_size
