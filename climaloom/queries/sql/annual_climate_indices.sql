SELECT station_id, year, count(*)::INT AS n_days,
    (count(*) FILTER (tmin < 0))::INT AS frost_days, (count(*) FILTER (tmax < 0))::INT AS ice_days,
    (count(*) FILTER (tmax > 25))::INT AS summer_days, (count(*) FILTER (tmin > 20))::INT AS tropical_nights,
    avg(tmax - tmin) AS mean_range,
    sum(greatest(18 - (tmax + tmin) / 2, 0)) AS heating_degree_days,
    sum(greatest((tmax + tmin) / 2 - 18, 0)) AS cooling_degree_days
FROM (SELECT station_id, year, date, temperature AS tmax FROM daily_values WHERE element = 'TMAX')
JOIN (SELECT station_id, date, temperature AS tmin FROM daily_values WHERE element = 'TMIN') USING (station_id, date)
GROUP BY ALL HAVING n_days >= 300
