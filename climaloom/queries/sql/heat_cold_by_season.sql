SELECT decade,
    CASE WHEN month IN (12, 1, 2) THEN if(latitude >= 0, 'winter', 'summer')
        WHEN month <= 5 THEN if(latitude >= 0, 'spring', 'autumn')
        WHEN month <= 8 THEN if(latitude >= 0, 'summer', 'winter')
        ELSE if(latitude >= 0, 'autumn', 'spring') END AS season,
    element, count(*) AS n_scored, count(*) FILTER (z > 1) AS heat_count, count(*) FILTER (z < -1) AS cold_count,
    avg(anomaly) AS avg_anomaly
FROM scored JOIN located USING (station_id)
WHERE z IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL
