SELECT group_name, group_label, is_vcas, count(*) AS master_rows
FROM masters
WHERE market = 'EU'
GROUP BY ALL
