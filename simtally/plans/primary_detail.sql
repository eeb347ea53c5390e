SELECT sim_no, strftime(activation_date, '%d-%m-%Y') AS ga_date, country
FROM current_pairs
WHERE NOT is_vcas
