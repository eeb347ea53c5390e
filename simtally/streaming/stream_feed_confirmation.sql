SELECT row_id, f.sim_no, f.activation_date AS feed_date, min(h.activation_date) AS confirmed_date
FROM feeds f
LEFT JOIN (SELECT DISTINCT sim_no, activation_date FROM histories WHERE market = 'EU') h
    ON h.sim_no = f.sim_no AND h.activation_date BETWEEN f.activation_date AND f.activation_date + 2
WHERE f.sim_no IS NOT NULL AND f.activation_date IS NOT NULL
GROUP BY ALL
