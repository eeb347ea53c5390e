WITH ids AS (
    SELECT lower(market) || '_feed' AS source_table, iccid AS raw_id, sim_no FROM feeds
    UNION ALL SELECT lower(market) || '_master', raw_id, sim_no FROM masters
    UNION ALL SELECT lower(market) || '_history', raw_id, sim_no FROM histories
),
top_ids AS (
    SELECT source_table, sim_no AS top_id, count(*) AS top_id_rows
    FROM ids
    WHERE sim_no IS NOT NULL
    GROUP BY source_table, sim_no
    QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY top_id_rows DESC, top_id) = 1
),
names(source_table) AS (
    VALUES ('eu_feed'), ('usa_feed'), ('tha_feed'), ('eu_master'), ('usa_master'), ('tha_master'),
           ('eu_history'), ('usa_history'), ('tha_history')
)
SELECT
    source_table,
    count(ids.source_table) AS row_count,
    row_count - count(raw_id) AS null_ids,
    count(*) FILTER (sim_no = '') AS empty_ids,
    count(*) FILTER (sim_no <> raw_id) AS changed_ids,
    count(DISTINCT sim_no) AS distinct_ids,
    max(length(raw_id))::INT AS longest_id,
    top_id,
    top_id_rows
FROM names LEFT JOIN ids USING (source_table) LEFT JOIN top_ids USING (source_table)
GROUP BY source_table, top_id, top_id_rows
