SELECT
    ['detail', 'subtotal', NULL, 'total'][grouping(group_label, country) + 1] AS row_kind,
    group_label,
    country,
    count(*) FILTER (is_current) AS current_count,
    count(*) FILTER (NOT is_current) AS prior_count,
    current_count - prior_count AS gap,
    if(prior_count = 0, 0, round_even(gap / prior_count * 100 * 100, 0) / 100) AS pct_change
FROM (SELECT * REPLACE (coalesce(group_label, 'Unknown') AS group_label) FROM pairs_of_both_years)
WHERE country IS NOT NULL
GROUP BY ROLLUP (group_label, country)
