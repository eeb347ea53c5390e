WITH counted AS (
    SELECT country, is_current, day(activation_date) AS on_day, cutoff_day
    FROM pairs_of_both_years JOIN report_period ON day(activation_date) <= cutoff_day
    WHERE NOT is_vcas AND country IS NOT NULL
)
SELECT
    country,
    day_no::INT AS day_no,
    count(*) FILTER (is_current AND on_day = day_no) AS current_count,
    count(*) FILTER (NOT is_current AND on_day = day_no) AS prior_count,
    count(*) FILTER (is_current AND on_day <= day_no) AS current_running,
    count(*) FILTER (NOT is_current AND on_day <= day_no) AS prior_running,
    current_running - prior_running AS running_gap
FROM (SELECT *, unnest(generate_series(1, cutoff_day)) AS day_no FROM counted)
GROUP BY country, day_no
