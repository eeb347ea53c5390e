WITH daily AS (
    SELECT market, country, month_start, activation_date, count(*) AS n,
           max(activation_date) OVER (PARTITION BY market) AS latest
    FROM facts
    GROUP BY market, country, month_start, activation_date
),
months(market, compared) AS (
    SELECT market, month_start FROM daily
    INTERSECT SELECT market, (month_start + INTERVAL 1 YEAR)::DATE FROM daily
),
counts AS (
    SELECT
        market, compared, country,
        sum(if(month_start = compared, n, 0))::BIGINT AS current_count,
        sum(n)::BIGINT - current_count AS prior_count,
        current_count - prior_count AS gap
    FROM months JOIN daily USING (market)
    WHERE month_start IN (compared, compared - INTERVAL 1 YEAR)
        AND (last_day(compared) < latest OR day(activation_date) <= day(latest))
    GROUP BY market, compared, country
)
SELECT
    market,
    compared AS month_start,
    if(gap > 0, 'gain', 'loss') AS direction,
    row_number() OVER (PARTITION BY market, compared, gap > 0 ORDER BY abs(gap) DESC, country)::INT
        AS place,
    country, current_count, prior_count, gap
FROM counts
WHERE gap <> 0
QUALIFY place <= 3
