WITH decade_values AS (
    SELECT station_id, year - year % 10 AS decade, avg(anomaly) AS value
    FROM tmax_anomalies GROUP BY ALL HAVING count(*) >= 24
), reach AS (
    SELECT station_id, lat::INT AS grid_lat, lon::INT AS grid_lon,
        round(2 * 6371 * asin(sqrt(least(1, sin(radians(lat - latitude) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lon - longitude) / 2) ^ 2))), 3) AS km
    FROM located JOIN range(-89, 90) AS parallels(lat) ON abs(lat - latitude) < 3, range(-180, 180) AS meridians(lon)
)
SELECT decade, grid_lat, grid_lon, count(*) AS n_stations, weighted_avg(value, 1 - km / 300) AS anomaly
FROM reach JOIN decade_values USING (station_id) WHERE km < 300 GROUP BY decade, grid_lat, grid_lon
