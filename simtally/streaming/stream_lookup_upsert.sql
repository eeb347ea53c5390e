SELECT market, sim_no, country, load_seq FROM latest_cards
