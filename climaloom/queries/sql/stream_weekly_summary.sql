SELECT station_id[:2] AS country_code, date_trunc('week', obs_date)::DATE AS week_start, element_code,
    count(*) FILTER (delay <= 7) AS n_on_time, count(*) FILTER (delay > 7) AS n_late,
    avg(reading) FILTER (delay <= 7) / 10 AS avg_value,
    min(measured) FILTER (delay <= 7) AS min_value,
    max(measured) FILTER (delay <= 7) AS max_value
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE - obs_date AS delay FROM reports)
WHERE station_id IS NOT NULL AND element_code IN ('TMAX', 'TMIN', 'PRCP') AND measured IS NOT NULL AND delay >= 0
GROUP BY ALL
