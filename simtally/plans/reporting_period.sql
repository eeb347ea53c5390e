SELECT
    *,
    strftime(current_start, '%b-%y') || ' (1-' || cutoff_day || ')' AS current_label,
    strftime(prior_start, '%b-%y') || ' (1-' || cutoff_day || ')' AS prior_label,
    strftime(report_date, '%d.%m.%Y') AS file_stamp
FROM report_period
