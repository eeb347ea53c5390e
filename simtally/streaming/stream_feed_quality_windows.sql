WITH judged AS (
    SELECT *, coalesce(sim_no, '') = '' AS bad_id,
           market = 'EU' AND activation_date IS NULL AS bad_date
    FROM feeds
)
SELECT
    market,
    date_trunc('hour', received_at) AS hour_start,
    count(*) AS feed_rows,
    count(*) FILTER (bad_id) AS bad_ids,
    count(*) FILTER (bad_date) AS bad_dates,
    count(*) FILTER (bad_id OR bad_date) / count(*) AS bad_share
FROM judged
GROUP BY ALL
