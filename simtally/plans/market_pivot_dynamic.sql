WITH tha AS (SELECT activation_date, country FROM secondary_pairs WHERE market = 'THA'),
lines AS (
    SELECT
        row_number() OVER (ORDER BY activation_date NULLS LAST)::INT AS row_no,
        activation_date,
        histogram(country) AS cells,
        count(*) AS line_total,
        list_append((SELECT list(DISTINCT country ORDER BY country) FROM tha), NULL) AS names
    FROM tha
    WHERE activation_date IS NOT NULL
    GROUP BY ROLLUP (activation_date)
)
SELECT
    row_no,
    col_no::INT AS col_no,
    coalesce(strftime(activation_date, '%d-%m-%Y'), 'Grand Total') AS ga_date,
    coalesce(name, 'Grand Total') AS country,
    CASE WHEN name IS NULL THEN line_total
         WHEN activation_date IS NULL THEN coalesce(cells[name], 0)
         ELSE cells[name] END::BIGINT AS activations
FROM (SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS col_no FROM lines)
