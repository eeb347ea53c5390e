SELECT activation_date, count(*) AS activations, max(received_at) AS last_received
FROM feeds
WHERE activation_date IS NOT NULL
GROUP BY activation_date
