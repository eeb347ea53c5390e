SELECT
    sim_no,
    activation_date,
    first(row_id ORDER BY received_at, row_id) AS row_id,
    min(received_at) AS received_at,
    count(*) AS copies
FROM feeds
WHERE sim_no IS NOT NULL AND activation_date IS NOT NULL
GROUP BY sim_no, activation_date
