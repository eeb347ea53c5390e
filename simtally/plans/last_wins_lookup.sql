SELECT market, sim_no, country, load_seq, master_rows
FROM latest_cards
JOIN (SELECT market, sim_no, count(*) AS master_rows FROM masters GROUP BY ALL)
    USING (market, sim_no)
