SELECT min(decade) AS first_decade, max(decade) AS last_decade,
    first(ratio ORDER BY decade) AS first_ratio, last(ratio ORDER BY decade) AS last_ratio,
    100 * (last_ratio / nullif(first_ratio, 0) - 1) AS total_increase_pct,
    last(heat_count ORDER BY decade) AS last_heat_count, last(cold_count ORDER BY decade) AS last_cold_count,
    max(greatest(heat_count, cold_count)) AS max_count, max(ratio) AS max_ratio
FROM heat_cold WHERE decade IS NOT NULL
