WITH dated AS (SELECT activation_date FROM feeds WHERE activation_date IS NOT NULL)
SELECT
    row_number() OVER (ORDER BY activation_date NULLS LAST)::INT AS row_no,
    coalesce(strftime(activation_date, '%d-%m-%Y'), 'Grand Total') AS ga_date,
    count(*) AS activations
FROM dated
GROUP BY ROLLUP (activation_date)
