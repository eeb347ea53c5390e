WITH lines AS (
    SELECT
        activation_date,
        histogram(country) AS cells,
        count(col_no) AS grand_total,
        if(activation_date IS NULL, 0, NULL) AS blank
    FROM secondary_pairs LEFT JOIN usa_columns USING (country)
    WHERE market = 'USA' AND activation_date IS NOT NULL
    GROUP BY ROLLUP (activation_date)
)
SELECT
    row_number() OVER (ORDER BY activation_date NULLS LAST)::INT AS row_no,
    coalesce(strftime(activation_date, '%d-%m-%Y'), 'Grand Total') AS ga_date,
    coalesce(cells['Morocco'], blank)::BIGINT AS morocco,
    coalesce(cells['Peru'], blank)::BIGINT AS peru,
    coalesce(cells['Ecuador'], blank)::BIGINT AS ecuador,
    coalesce(cells['Ghana'], blank)::BIGINT AS ghana,
    coalesce(cells['USA'], blank)::BIGINT AS usa,
    coalesce(cells['China'], blank)::BIGINT AS china,
    coalesce(cells['Colombia'], blank)::BIGINT AS colombia,
    coalesce(cells['Mexico'], blank)::BIGINT AS mexico,
    coalesce(cells['EU'], blank)::BIGINT AS eu,
    coalesce(cells['Turkey'], blank)::BIGINT AS turkey,
    coalesce(cells['India'], blank)::BIGINT AS india,
    coalesce(cells['Senegal'], blank)::BIGINT AS senegal,
    coalesce(cells['Argentina'], blank)::BIGINT AS argentina,
    coalesce(cells['Equatorial Guinea'], blank)::BIGINT AS equatorial_guinea,
    coalesce(cells['South Africa'], blank)::BIGINT AS south_africa,
    coalesce(cells['Philippines'], blank)::BIGINT AS philippines,
    coalesce(cells['Bolivia'], blank)::BIGINT AS bolivia,
    coalesce(cells['Chile'], blank)::BIGINT AS chile,
    coalesce(cells['Unknown'], blank)::BIGINT AS unknown_country,
    grand_total
FROM lines
