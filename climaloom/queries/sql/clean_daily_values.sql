SELECT station_id, date, max(temperature) FILTER (element = 'TMAX') AS tmax,
    max(temperature) FILTER (element = 'TMIN') AS tmin, max(precipitation) AS prcp
FROM daily_values GROUP BY ALL
