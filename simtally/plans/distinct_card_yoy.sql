WITH activations AS (
    SELECT TRUE AS is_current, sim_no
    FROM feeds JOIN report_period ON activation_date BETWEEN current_start AND report_date
    UNION ALL SELECT FALSE, sim_no FROM prior_rows WHERE market = 'EU'
)
SELECT
    country,
    count(DISTINCT sim_no) FILTER (is_current) AS current_count,
    count(DISTINCT sim_no) FILTER (NOT is_current) AS prior_count,
    current_count - prior_count AS gap,
    if(prior_count = 0, 0, round_even(gap / prior_count * 100 * 100, 0) / 100) AS pct_change
FROM activations JOIN eu_cards USING (sim_no)
WHERE sim_no <> '' AND NOT is_vcas AND country IS NOT NULL
GROUP BY country
