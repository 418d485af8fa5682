SELECT a.station_id AS station_a, b.station_id AS station_b, distance_km, count(*)::INT AS n_months,
    CASE WHEN least(stddev_pop(a.anomaly), stddev_pop(b.anomaly)) > 1e-12
        THEN corr(a.anomaly, b.anomaly) END AS correlation
FROM distances
JOIN tmax_anomalies AS a ON a.station_id = distances.station_id
JOIN tmax_anomalies AS b ON b.station_id = neighbour_id AND b.year = a.year AND b.month = a.month
WHERE km <= 100 AND distances.station_id < neighbour_id GROUP BY ALL HAVING n_months >= 24
