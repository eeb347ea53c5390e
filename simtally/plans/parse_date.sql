SELECT
    row_id,
    activation_date,
    strftime(activation_date, '%d-%m-%Y') AS shown_date,
    year(activation_date)::INT AS year_no,
    month(activation_date)::INT AS month_no,
    day(activation_date)::INT AS day_no
FROM feeds
WHERE market = 'EU'
