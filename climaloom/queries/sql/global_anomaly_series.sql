SELECT year, n_months, n_cells, anomaly,
    avg(anomaly) OVER (ORDER BY year RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS running_mean
FROM (
    SELECT year, count(*)::INT AS n_months, avg(mean) AS anomaly FROM (
        SELECT year, month, weighted_avg(anomaly, cos(radians(cell_lat + 2.5))) AS mean
        FROM cell_months GROUP BY year, month
    ) GROUP BY year
) JOIN (SELECT year, count(DISTINCT (cell_lat, cell_lon))::INT AS n_cells FROM cell_months GROUP BY year) USING (year)
