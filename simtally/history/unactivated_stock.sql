WITH listed AS (
    SELECT 'EU' AS market, sim_no, coalesce(trimmed_country, 'Unknown') AS country FROM eu_cards
    UNION SELECT market, sim_no, coalesce(trimmed_country, 'Unknown') FROM latest_cards
),
activated AS (
    SELECT market, sim_no FROM histories
    UNION SELECT market, left(sim_no, -1) FROM histories WHERE market <> 'EU'
)
SELECT
    market,
    country,
    count(*) AS listed_sims,
    listed_sims - count(activated.sim_no) AS unactivated_sims,
    unactivated_sims / listed_sims AS unactivated_share
FROM listed LEFT JOIN activated USING (market, sim_no)
WHERE listed.sim_no <> ''
GROUP BY market, country
