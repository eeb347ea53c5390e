WITH monthly AS (SELECT market, country, month_start, count(*) AS n FROM facts GROUP BY ALL)
SELECT
    market, country, m.month_start,
    m.n AS activations,
    sum(if(o.month_start = m.month_start - INTERVAL 1 MONTH, o.n, 0))::BIGINT AS previous_month,
    sum(if(o.month_start = m.month_start - INTERVAL 1 YEAR, o.n, 0))::BIGINT AS prior_year,
    sum(if(year(o.month_start) = year(m.month_start), o.n, 0))::BIGINT AS year_to_date,
    m.n / sum(m.n) OVER (PARTITION BY market, m.month_start) AS market_share
FROM monthly m JOIN monthly o USING (market, country)
WHERE o.month_start <= m.month_start
GROUP BY market, country, m.month_start, m.n
