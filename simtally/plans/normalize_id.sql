SELECT market, row_id, sim_no, left(sim_no, -1) AS fallback_id FROM feeds
