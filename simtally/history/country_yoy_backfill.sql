WITH pairs AS (
    SELECT activation_date, country, count(*) AS n
    FROM histories JOIN eu_cards USING (sim_no)
    WHERE market = 'EU' AND NOT is_vcas AND country IS NOT NULL
    GROUP BY ALL
),
report_dates AS (SELECT DISTINCT activation_date AS report_date FROM histories WHERE market = 'EU')
SELECT
    report_date,
    country,
    sum(if(year(activation_date) = year(report_date), n, 0))::BIGINT AS current_count,
    sum(n)::BIGINT - current_count AS prior_count,
    current_count - prior_count AS gap,
    if(prior_count = 0, 0, round_even(gap / prior_count * 100 * 100, 0) / 100) AS pct_change
FROM report_dates
JOIN pairs
    ON month(activation_date) = month(report_date)
    AND day(activation_date) <= day(report_date)
    AND year(report_date) - year(activation_date) IN (0, 1)
GROUP BY report_date, country
