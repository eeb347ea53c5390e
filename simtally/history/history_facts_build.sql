SELECT
    market, month_start, country, is_vcas,
    count(*) AS activations,
    count(DISTINCT sim_no) AS distinct_sims
FROM facts
GROUP BY ALL
