WITH daily AS (
    SELECT market, country, activation_date, count(*) AS n,
           max(activation_date) OVER (PARTITION BY market) AS latest
    FROM facts
    GROUP BY market, country, activation_date
),
-- A day can have a positive median only if one of the five weeks before it has activations.
judged AS (
    SELECT DISTINCT market, country, latest, activation_date + unnest([7, 14, 21, 28, 35]) AS today
    FROM daily
),
weeks AS (SELECT *, unnest(generate_series(0, 8))::INT AS back FROM judged),
levels AS (
    SELECT
        w.market, w.country, today AS activation_date,
        max(coalesce(n, 0)) FILTER (back = 0) AS activations,
        median(coalesce(n, 0)::DOUBLE) FILTER (back > 0) AS expected
    FROM weeks w
    LEFT JOIN daily d
        ON d.market = w.market AND d.country = w.country AND d.activation_date = today - 7 * back
    WHERE today <= w.latest
    GROUP BY w.market, w.country, today
)
SELECT *, if(activations > expected, 'spike', 'drop') AS direction
FROM levels
WHERE expected > 0 AND abs(activations - expected) >= 5
    AND (activations > 2 * expected OR activations < expected / 2)
