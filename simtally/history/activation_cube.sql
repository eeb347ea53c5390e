SELECT
    market, country, month_start, is_vcas,
    count(*) AS activations,
    count(DISTINCT sim_no) AS distinct_sims
FROM facts
GROUP BY CUBE (market, country, month_start, is_vcas)
