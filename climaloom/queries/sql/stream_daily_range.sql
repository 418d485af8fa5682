SELECT station_id, obs_date, high / 10 AS tmax, low / 10 AS tmin,
    (high + low) / 20 AS mean_temperature, (high - low) / 10 AS daily_range
FROM (SELECT station_id, obs_date, reading::BIGINT AS high FROM current_reports WHERE element_code = 'TMAX')
JOIN (SELECT station_id, obs_date, reading::BIGINT AS low FROM current_reports WHERE element_code = 'TMIN')
    USING (station_id, obs_date)
WHERE high <> -9999 AND low <> -9999
