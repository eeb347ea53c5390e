WITH booked AS (SELECT sim_no, activation_date FROM histories WHERE market = 'EU'),
added AS (
    SELECT sim_no, activation_date FROM feeds
    WHERE sim_no IS NOT NULL AND activation_date IS NOT NULL
    EXCEPT FROM booked
)
SELECT
    activation_date,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS inserted_rows,
    count(*) AS rows_after
FROM (SELECT *, FALSE AS is_new FROM booked UNION ALL SELECT *, TRUE FROM added)
GROUP BY activation_date
