WITH counted(table_name, row_count, activations) AS (
    SELECT 'primary_detail', count(*), count(*) FROM current_pairs WHERE NOT is_vcas
    UNION ALL SELECT 'segment_detail', count(*), count(*) FROM current_pairs WHERE is_vcas
    UNION ALL SELECT 'usa_detail', count(*), count(*) FROM secondary_pairs WHERE market = 'USA'
    UNION ALL SELECT 'tha_detail', count(*), count(*) FROM secondary_pairs WHERE market = 'THA'
    UNION ALL
    SELECT 'country_yoy', count(DISTINCT country) + 1, count(country) FILTER (is_current)
    FROM pairs_of_both_years WHERE NOT is_vcas
    UNION ALL
    SELECT 'daily_summary', count(DISTINCT activation_date) + 1, count(activation_date) FROM feeds
    UNION ALL
    SELECT 'segment_daily_summary', count(DISTINCT activation_date) + 1, count(activation_date)
    FROM current_pairs WHERE is_vcas
    UNION ALL
    SELECT 'daily_yoy', count(DISTINCT day(activation_date)) + 1, count(*) FILTER (is_current)
    FROM pairs_of_both_years JOIN report_period ON day(activation_date) <= cutoff_day
    WHERE NOT is_vcas
    UNION ALL
    SELECT 'market_pivot_fixed', count(DISTINCT activation_date) + 1, count(col_no)
    FROM secondary_pairs LEFT JOIN usa_columns USING (country)
    WHERE market = 'USA' AND activation_date IS NOT NULL
    UNION ALL
    SELECT 'market_pivot_dynamic', count(DISTINCT activation_date) + 1, count(activation_date)
    FROM secondary_pairs WHERE market = 'THA'
)
SELECT table_name, (SELECT report_date FROM report_period) AS report_date, row_count, activations
FROM counted
