SELECT decade, anomaly_type AS old_type,
    CASE WHEN new_z > 2 THEN 'extreme_heat' WHEN new_z > 1 THEN 'heat'
        WHEN new_z < -2 THEN 'extreme_cold' WHEN new_z < -1 THEN 'cold' ELSE 'normal' END AS new_type,
    count(*) AS count
FROM (
    SELECT decade, anomaly_type, round((value - mean) / nullif(deviation, 0), 9) AS new_z
    FROM scored LEFT JOIN (
        SELECT station_id, month, day, element, avg(value) AS mean, stddev_samp(value) AS deviation
        FROM observations WHERE year BETWEEN 1991 AND 2020 GROUP BY ALL
    ) USING (station_id, month, day, element)
    WHERE element <> 'PRCP' AND year IS NOT NULL
) GROUP BY ALL
