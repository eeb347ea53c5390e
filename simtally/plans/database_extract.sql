WITH stored AS (
    SELECT lower(market) || '_master' AS source_table, raw_id, NULL::DATE AS activation_date
    FROM stored_masters
    UNION ALL SELECT lower(market) || '_history', raw_id, activation_date FROM stored_histories
),
names(source_table) AS (
    VALUES ('eu_master'), ('usa_master'), ('tha_master'),
           ('eu_history'), ('usa_history'), ('tha_history')
)
SELECT
    source_table,
    count(stored.source_table) AS row_count,
    row_count - count(raw_id) AS null_ids,
    count(DISTINCT raw_id) AS raw_ids,
    min(activation_date) AS first_date,
    max(activation_date) AS last_date
FROM names LEFT JOIN stored USING (source_table)
GROUP BY source_table
