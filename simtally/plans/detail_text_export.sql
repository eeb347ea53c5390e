SELECT
    table_name,
    country,
    count(*) AS row_count,
    count(DISTINCT sim_no) AS distinct_ids,
    count(activation_date) AS dated_rows
FROM (
    SELECT if(is_vcas, 'segment_detail', 'primary_detail') AS table_name, * FROM current_pairs
    UNION ALL BY NAME
    SELECT lower(market) || '_detail' AS table_name, * FROM secondary_pairs
)
GROUP BY table_name, country
