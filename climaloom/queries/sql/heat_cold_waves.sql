SELECT station_id, kind, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS n_days,
    (count(*) FILTER (abs(z) > 2))::INT AS extreme_days, arg_max(anomaly, abs(anomaly)) AS peak_anomaly
FROM (
    SELECT *, if(element = 'TMAX', 'heat', 'cold') AS kind,
        date - (row_number() OVER (PARTITION BY station_id, element ORDER BY date))::INT AS run
    FROM scored_daily WHERE (element = 'TMAX' AND z > 1) OR (element = 'TMIN' AND z < -1)
) GROUP BY station_id, kind, run HAVING count(*) >= 3
