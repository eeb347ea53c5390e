WITH by_day AS (
    SELECT is_current, current_start + day(activation_date)::INT - 1 AS line
    FROM pairs_of_both_years JOIN report_period ON day(activation_date) <= cutoff_day
    WHERE NOT is_vcas
),
usa AS (SELECT * FROM secondary_pairs WHERE market = 'USA' AND activation_date IS NOT NULL),
tha AS (SELECT * FROM secondary_pairs WHERE market = 'THA'),
sections(section_no, section, measures) AS (
    SELECT 1, 'daily_summary', ['Count']
    UNION ALL
    SELECT 2, 'daily_yoy',
           [strftime(current_start, '%b-%y'), strftime(prior_start, '%b-%y'), 'Diff']
    FROM report_period
    UNION ALL SELECT 3, 'segment_daily_summary', ['Count']
    UNION ALL SELECT 4, 'market_pivot_fixed', list(country ORDER BY col_no) || ['Grand Total']
    FROM usa_columns WHERE country <> 'Unknown' OR country IN (SELECT country FROM usa)
    UNION ALL
    SELECT 5, 'market_pivot_dynamic',
           list_append(list(DISTINCT country ORDER BY country), 'Grand Total')
    FROM tha
),
-- What each activation adds to which column of which line.
entries(section_no, line, measure, amount) AS (
    SELECT 1, activation_date, 'Count', 1 FROM feeds
    UNION ALL
    SELECT 2, line, strftime(if(is_current, line, line - INTERVAL 1 YEAR), '%b-%y'), 1 FROM by_day
    UNION ALL SELECT 2, line, 'Diff', if(is_current, 1, -1) FROM by_day
    UNION ALL SELECT 3, activation_date, 'Count', 1 FROM current_pairs WHERE is_vcas
    UNION ALL SELECT 4, activation_date, country, 1 FROM usa
    UNION ALL SELECT 4, activation_date, 'Grand Total', 1 FROM usa JOIN usa_columns USING (country)
    UNION ALL SELECT 5, activation_date, unnest([country, 'Grand Total']), 1 FROM tha
),
sums AS (
    SELECT section_no, line, measure, sum(amount)::BIGINT AS amount
    FROM entries WHERE line IS NOT NULL
    GROUP BY section_no, measure, ROLLUP (line)
),
lines AS (
    SELECT *, row_number() OVER (PARTITION BY section_no ORDER BY line NULLS LAST)::INT AS row_no
    FROM (SELECT section_no, line FROM sums UNION SELECT section_no, NULL FROM sections)
),
cells AS (
    SELECT *, unnest(measures) AS measure, generate_subscripts(measures, 1)::INT AS col_no
    FROM lines JOIN sections USING (section_no)
)
SELECT
    c.section_no, section, row_no,
    coalesce(
        if(c.section_no = 2, day(c.line)::VARCHAR, strftime(c.line, '%d-%m-%Y')), 'Grand Total'
    ) AS row_label,
    col_no, c.measure,
    coalesce(amount, if(c.section_no <= 3 OR c.line IS NULL OR col_no = len(measures), 0, NULL))
        AS cell_value
FROM cells c
LEFT JOIN sums s
    ON s.section_no = c.section_no AND s.measure = c.measure AND s.line IS NOT DISTINCT FROM c.line
