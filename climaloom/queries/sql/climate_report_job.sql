SELECT decade, heat_count, cold_count, ratio,
    100 * heat_count / (heat_count + cold_count) AS heat_pct,
    100 * cold_count / (heat_count + cold_count) AS cold_pct,
    CASE WHEN ratio > 1 THEN 'heat' WHEN ratio < 1 THEN 'cold' WHEN ratio = 1 THEN 'equal' END AS dominance,
    100 * (ratio / nullif(lag(ratio) OVER (ORDER BY decade), 0) - 1) AS ratio_change_pct
FROM heat_cold WHERE decade IS NOT NULL
