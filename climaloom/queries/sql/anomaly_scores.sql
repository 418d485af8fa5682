SELECT station_id, date, year, month, element, temperature,
    avg_temperature, stddev_temperature, anomaly, z_score, anomaly_type
FROM scored
