SELECT market, feed_sim_no, sim_no, strftime(activation_date, '%d-%m-%Y') AS ga_date, country
FROM secondary_pairs
