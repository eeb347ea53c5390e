SELECT
    market,
    sim_no,
    count(*) AS feed_rows,
    count(DISTINCT iccid) AS spellings,
    if(market = 'EU', count(DISTINCT activation_date), NULL) AS distinct_dates,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM feeds
WHERE sim_no IS NOT NULL
GROUP BY market, sim_no
HAVING feed_rows > 1
