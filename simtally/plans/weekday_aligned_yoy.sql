WITH counted AS (
    SELECT if(is_current, 'current', 'prior') AS side, country, is_vcas FROM pairs_of_both_years
    UNION ALL
    SELECT 'aligned', country, is_vcas
    FROM histories
    JOIN report_period ON activation_date + 364 BETWEEN current_start AND report_date
    JOIN eu_cards USING (sim_no)
    WHERE market = 'EU'
)
SELECT
    country,
    count(*) FILTER (side = 'current') AS current_count,
    count(*) FILTER (side = 'prior') AS prior_count,
    count(*) FILTER (side = 'aligned') AS aligned_count,
    current_count - prior_count AS gap,
    current_count - aligned_count AS aligned_gap,
    gap - aligned_gap AS calendar_effect
FROM counted
WHERE NOT is_vcas AND country IS NOT NULL
GROUP BY country
