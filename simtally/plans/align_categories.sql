WITH seen AS (
    SELECT country, count(activation_date) AS dated, count(*) - dated AS undated
    FROM secondary_pairs
    WHERE market = 'USA'
    GROUP BY country
)
SELECT
    country,
    if(country <> 'Unknown' OR dated > 0, col_no, NULL) AS col_no,
    coalesce(dated, 0) AS dated_rows,
    coalesce(undated, 0) AS undated_rows
FROM seen FULL JOIN usa_columns USING (country)
WHERE country <> 'Unknown' OR dated IS NOT NULL
