SELECT
    activation_date,
    received_at::DATE AS received_date,
    (received_date - activation_date)::INT AS days_late,
    count(*) AS added_rows,
    sum(count(*)) OVER (PARTITION BY activation_date ORDER BY received_date)::BIGINT AS known_rows,
    known_rows / sum(count(*)) OVER (PARTITION BY activation_date) AS known_share
FROM feeds
WHERE activation_date IS NOT NULL
GROUP BY activation_date, received_date
