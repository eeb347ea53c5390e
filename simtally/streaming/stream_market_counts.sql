SELECT market, activation_date, country, count(*) AS activations
FROM secondary_pairs
WHERE activation_date IS NOT NULL
GROUP BY ALL
