WITH reported AS (
    SELECT sim_no, count(*) AS n, min(activation_date) AS feed_date
    FROM feeds JOIN report_period ON activation_date BETWEEN current_start AND report_date
    WHERE sim_no IS NOT NULL
    GROUP BY sim_no
),
booked AS (
    SELECT sim_no, count(*) AS n, min(activation_date) AS history_date
    FROM histories JOIN report_period ON activation_date BETWEEN current_start AND report_date
    WHERE market = 'EU' AND sim_no IS NOT NULL
    GROUP BY sim_no
)
SELECT
    sim_no,
    CASE WHEN b.n IS NULL THEN 'feed_only' WHEN r.n IS NULL THEN 'history_only'
         WHEN r.n <> b.n THEN 'count_differs' WHEN feed_date <> history_date THEN 'date_differs'
    END AS status,
    coalesce(r.n, 0) AS feed_rows,
    coalesce(b.n, 0) AS history_rows,
    feed_date,
    history_date
FROM reported r FULL JOIN booked b USING (sim_no)
WHERE status IS NOT NULL
