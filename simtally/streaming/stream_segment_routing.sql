SELECT
    if(is_vcas, 'segment_detail', 'primary_detail') AS table_name,
    row_id, sim_no, activation_date, country
FROM current_pairs
