SELECT
    f.market, row_id, f.sim_no,
    m.sim_no AS matched_id,
    (length(f.sim_no) - length(m.sim_no))::INT AS dropped_chars,
    coalesce(trimmed_country, 'Unknown') AS country
FROM (SELECT * FROM resolved_feeds WHERE match_kind = 'none' AND sim_no IS NOT NULL) f
LEFT JOIN latest_cards m
    ON m.market = f.market AND m.sim_no <> '' AND starts_with(f.sim_no, m.sim_no)
QUALIFY row_number() OVER (PARTITION BY f.market, row_id ORDER BY dropped_chars) = 1
