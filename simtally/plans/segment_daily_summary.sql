SELECT
    row_number() OVER (ORDER BY activation_date NULLS LAST)::INT AS row_no,
    coalesce(strftime(activation_date, '%d-%m-%Y'), 'Grand Total') AS ga_date,
    count(*) AS activations
FROM current_pairs
WHERE is_vcas AND activation_date IS NOT NULL
GROUP BY ROLLUP (activation_date)
