SELECT
    market,
    country,
    count(*) FILTER (is_current) AS current_count,
    count(*) FILTER (NOT is_current) AS prior_count,
    current_count - prior_count AS gap,
    if(prior_count = 0, 0, round_even(gap / prior_count * 100 * 100, 0) / 100) AS pct_change
FROM (
    SELECT TRUE AS is_current, market, country
    FROM secondary_pairs JOIN report_period ON activation_date BETWEEN current_start AND report_date
    UNION ALL
    SELECT FALSE, market, country
    FROM resolved_rows JOIN report_period ON activation_date BETWEEN prior_start AND prior_end
    WHERE origin = 'history'
)
GROUP BY market, country
