WITH days AS (
    SELECT is_current, day(activation_date) AS day_no FROM pairs_of_both_years WHERE NOT is_vcas
)
SELECT
    row_number() OVER (ORDER BY day_no NULLS LAST)::INT AS row_no,
    coalesce(day_no::VARCHAR, 'Grand Total') AS day_label,
    count(*) FILTER (is_current) AS current_count,
    count(*) FILTER (NOT is_current) AS prior_count,
    current_count - prior_count AS diff
FROM days
WHERE day_no <= (SELECT cutoff_day FROM report_period)
GROUP BY ROLLUP (day_no)
