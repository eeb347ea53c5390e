SELECT
    f.market, f.row_id, f.sim_no,
    CASE
        WHEN f.sim_no IS NULL THEN 'missing_id'
        WHEN f.sim_no = '' THEN 'empty_id'
        WHEN f.market = 'EU' THEN CASE
            WHEN activation_date IS NULL THEN 'bad_date'
            WHEN activation_date < (SELECT current_start FROM report_period) THEN 'other_month'
            WHEN NOT EXISTS (FROM eu_cards m WHERE m.sim_no = f.sim_no) THEN 'not_in_master'
            ELSE 'ok'
        END
        WHEN match_kind = 'none' THEN 'not_in_master'
        WHEN NOT EXISTS (
            FROM histories h
            WHERE h.market = f.market AND h.sim_no = f.sim_no AND h.activation_date IS NOT NULL
        ) THEN 'no_history'
        ELSE 'ok'
    END AS status
FROM feeds f LEFT JOIN resolved_feeds USING (market, row_id)
