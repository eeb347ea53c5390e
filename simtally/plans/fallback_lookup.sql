SELECT market, row_id, sim_no, match_kind, country FROM resolved_feeds
