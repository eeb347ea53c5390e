SELECT sim_no, activation_date
FROM histories
JOIN report_period
    ON year(activation_date) = year(report_date) - 1
    AND month(activation_date) = month(report_date)
    AND day(activation_date) <= cutoff_day
WHERE market = 'EU'
