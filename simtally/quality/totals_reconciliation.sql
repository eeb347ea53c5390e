SELECT
    count(DISTINCT row_id) AS feed_rows,
    count(DISTINCT row_id) FILTER (activation_date IS NOT NULL) AS daily_total,
    count(*) - feed_rows AS extra_rows,
    count(*) FILTER (is_vcas) AS vcas_rows,
    count(*) FILTER (NOT is_vcas) AS primary_rows,
    count(*) FILTER (NOT is_vcas AND country IS NULL) AS no_country_rows,
    count(*) FILTER (NOT is_vcas AND activation_date IS NULL) AS undated_rows,
    count(*) FILTER (NOT is_vcas AND day(activation_date) > cutoff_day) AS past_cutoff_rows,
    primary_rows - no_country_rows AS country_total,
    primary_rows - undated_rows - past_cutoff_rows AS by_day_total
FROM (SELECT *, (SELECT cutoff_day FROM report_period) AS cutoff_day FROM current_pairs)
