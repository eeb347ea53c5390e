WITH digits AS (
    SELECT *, reverse(regexp_extract(sim_no, '^(\d{19,20})f?$', 1)) AS backwards FROM resolved_feeds
)
SELECT
    market,
    match_kind,
    CASE
        WHEN coalesce(backwards, '') = '' THEN 'malformed'
        WHEN list_sum([
            n // 10 + n % 10
            FOR n IN [backwards[i]::INT * (2 - i % 2) FOR i IN generate_series(1, len(backwards))]
        ]) % 10 = 0 THEN 'valid'
        ELSE 'invalid'
    END AS verdict,
    count(*) AS feed_rows,
    count(DISTINCT sim_no) AS distinct_ids
FROM digits
GROUP BY ALL
