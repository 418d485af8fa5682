SELECT decade, count(*) AS n_stations,
    count(*) FILTER (heat_pct > 50) AS heat_dominated, count(*) FILTER (heat_pct < 50) AS cold_dominated,
    avg(heat_pct) AS mean_heat_pct, 100 * max(n) / sum(n) AS largest_station_pct
FROM (
    SELECT station_id, decade, count(*) AS n, 100 * count(*) FILTER (z > 1) / count(*) AS heat_pct
    FROM scored WHERE abs(z) > 1 AND decade IS NOT NULL GROUP BY ALL
)
GROUP BY decade
