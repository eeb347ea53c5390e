WITH counts AS (
    SELECT
        country AS name,
        count(*) FILTER (is_current) AS current_count,
        count(*) FILTER (NOT is_current) AS prior_count,
        current_count - prior_count AS gap
    FROM pairs_of_both_years
    WHERE NOT is_vcas AND country IS NOT NULL
    GROUP BY ROLLUP (country)
)
SELECT
    row_number() OVER (ORDER BY name IS NULL, gap, name)::INT AS row_no,
    coalesce(name, 'Grand Total') AS country,
    current_count, prior_count, gap,
    if(prior_count = 0, 0, round_even(gap / prior_count * 100 * 100, 0) / 100) AS pct_change
FROM counts
