SELECT
    row_id, sim_no, activation_date, country, group_label,
    count(*) FILTER (in_master) OVER (PARTITION BY row_id) AS master_rows
FROM current_pairs
