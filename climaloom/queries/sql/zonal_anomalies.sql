SELECT band_lat, (year // 10 * 10)::INT AS decade, count(*)::INT AS n_months,
    avg(n_cells) AS mean_cells, avg(anomaly) AS anomaly
FROM (
    SELECT (30 * floor(cell_lat / 30))::INT AS band_lat, year, month, count(*) AS n_cells,
        sum(anomaly * cos(radians(cell_lat + 2.5))) / sum(cos(radians(cell_lat + 2.5))) AS anomaly
    FROM cell_months GROUP BY ALL
)
GROUP BY ALL
