-- The cleaned inputs and the joins that many of the jobs' SQL definitions start from.
WITH stored_feeds AS (
    SELECT 'EU' AS market, row_id, iccid, ga_date, received_at FROM eu_feed
    UNION ALL SELECT 'USA', row_id, iccid, NULL, received_at FROM usa_feed
    UNION ALL SELECT 'THA', row_id, iccid, NULL, received_at FROM tha_feed
),
stored_masters AS (
    SELECT 'EU' AS market, sim_no AS raw_id, country, group_name, NULL::BIGINT AS load_seq
    FROM eu_master
    UNION ALL SELECT 'USA', sim_no, country, NULL, load_seq FROM usa_master
    UNION ALL SELECT 'THA', sim_no, country, NULL, load_seq FROM tha_master
),
stored_histories AS (
    SELECT 'EU' AS market, sim_no AS raw_id, activation_date::DATE AS activation_date
    FROM eu_history
    UNION ALL SELECT 'USA', sim_no, activation_date::DATE FROM usa_history
    UNION ALL SELECT 'THA', sim_no, activation_date::DATE FROM tha_history
),
feeds AS (
    SELECT
        *,
        lower(ltrim(regexp_replace(iccid, '[''"\t-\r\x1c-\x1f\x85\pZ]', '', 'g'), '0')) AS sim_no,
        CASE
            WHEN contains(ga_date, '0000') THEN NULL
            WHEN regexp_full_match(ga_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                THEN try_strptime(ga_date[:10], '%Y-%m-%d')
            WHEN regexp_full_match(ga_date, '\d\d?/\d\d?/\d{4}')
                THEN try_strptime(ga_date, '%m/%d/%Y')
        END::DATE AS activation_date
    FROM stored_feeds
),
masters AS (
    SELECT
        *,
        lower(ltrim(regexp_replace(raw_id, '[''"\t-\r\x1c-\x1f\x85\pZ]', '', 'g'), '0')) AS sim_no,
        regexp_replace(upper(group_name), '[\t-\r\x1c-\x1f\x85\pZ_-]', '', 'g') AS group_label,
        group_label IS NOT DISTINCT FROM 'TLSVCAS' AS is_vcas,
        regexp_replace(country, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
            AS trimmed_country
    FROM stored_masters
),
histories AS (
    SELECT
        *,
        lower(ltrim(regexp_replace(raw_id, '[''"\t-\r\x1c-\x1f\x85\pZ]', '', 'g'), '0')) AS sim_no
    FROM stored_histories
),
report_period AS (
    SELECT
        report_date,
        day(report_date)::INT AS cutoff_day,
        date_trunc('month', report_date)::DATE AS current_start,
        (current_start - INTERVAL 1 YEAR)::DATE AS prior_start,
        least(prior_start + cutoff_day - 1, last_day(prior_start)) AS prior_end
    FROM (SELECT max(activation_date) AS report_date FROM feeds)
),
eu_cards AS (
    SELECT sim_no, country, trimmed_country, group_label, is_vcas FROM masters WHERE market = 'EU'
),
current_pairs AS (
    SELECT row_id, f.sim_no, activation_date, country, group_label, is_vcas IS TRUE AS is_vcas,
           m.sim_no IS NOT NULL AS in_master
    FROM feeds f LEFT JOIN eu_cards m ON m.sim_no = f.sim_no
    WHERE market = 'EU'
),
prior_rows AS (
    SELECT market, sim_no, activation_date
    FROM histories JOIN report_period ON activation_date BETWEEN prior_start AND prior_end
),
pairs_of_both_years AS (
    SELECT TRUE AS is_current, activation_date, country, group_label, is_vcas FROM current_pairs
    UNION ALL
    SELECT FALSE, activation_date, country, group_label, is_vcas IS TRUE
    FROM prior_rows LEFT JOIN eu_cards USING (sim_no)
    WHERE market = 'EU'
),
latest_cards AS (
    SELECT * FROM masters
    WHERE market <> 'EU' AND sim_no IS NOT NULL
    QUALIFY load_seq = max(load_seq) OVER (PARTITION BY market, sim_no)
),
resolved_rows AS (
    SELECT
        r.*,
        CASE WHEN e.sim_no IS NOT NULL THEN 'exact' WHEN s.sim_no IS NOT NULL THEN 'fallback'
             ELSE 'none' END AS match_kind,
        coalesce(if(e.sim_no IS NOT NULL, e.trimmed_country, s.trimmed_country), 'Unknown')
            AS country
    FROM (
        SELECT 'feed' AS origin, market, row_id, sim_no, activation_date FROM feeds
        UNION ALL SELECT 'history', market, NULL, sim_no, activation_date FROM histories
    ) r
    LEFT JOIN latest_cards e ON e.market = r.market AND e.sim_no = r.sim_no
    LEFT JOIN latest_cards s ON s.market = r.market AND s.sim_no = left(r.sim_no, -1)
    WHERE r.market <> 'EU'
),
resolved_feeds AS (
    SELECT market, row_id, sim_no, match_kind, country FROM resolved_rows WHERE origin = 'feed'
),
secondary_pairs AS (
    SELECT f.market, f.sim_no AS feed_sim_no, h.sim_no, h.activation_date, f.country
    FROM resolved_feeds f LEFT JOIN histories h ON h.market = f.market AND h.sim_no = f.sim_no
),
facts AS (
    SELECT *, date_trunc('month', activation_date)::DATE AS month_start
    FROM (
        SELECT market, sim_no, activation_date, coalesce(trimmed_country, 'Unknown') AS country,
               is_vcas IS TRUE AS is_vcas
        FROM histories LEFT JOIN eu_cards USING (sim_no)
        WHERE market = 'EU'
        UNION ALL
        SELECT market, sim_no, activation_date, country, FALSE
        FROM resolved_rows WHERE origin = 'history'
    )
    WHERE activation_date IS NOT NULL
),
-- The columns of the USA cross-tab, from left to right.
usa_columns AS (
    SELECT unnest(names) AS country, generate_subscripts(names, 1)::INT AS col_no
    FROM (SELECT [
        'Morocco', 'Peru', 'Ecuador', 'Ghana', 'USA', 'China', 'Colombia', 'Mexico', 'EU', 'Turkey',
        'India', 'Senegal', 'Argentina', 'Equatorial Guinea', 'South Africa', 'Philippines',
        'Bolivia', 'Chile', 'Unknown'
    ] AS names)
)
