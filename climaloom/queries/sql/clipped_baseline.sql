WITH RECURSIVE kept AS (
    SELECT station_id, month, element, list(value) AS readings, count(*) AS n, 0 AS rounds
    FROM observations WHERE element <> 'PRCP' AND year BETWEEN 1981 AND 2010 AND month BETWEEN 1 AND 12 GROUP BY ALL
    UNION ALL
    SELECT station_id, month, element, fewer, n, rounds + 1 FROM (
        SELECT *, [v FOR v IN readings IF round(abs(v - mean) / deviation, 9) <= 3] AS fewer
        FROM (SELECT *, list_avg(readings) AS mean, list_stddev_samp(readings) AS deviation FROM kept)
        WHERE deviation > 0
    ) WHERE len(fewer) < len(readings)
)
SELECT station_id, month, element, len(readings) AS n_kept, n - n_kept AS n_removed, rounds,
    list_avg(readings) / 10 AS avg_temperature, list_stddev_samp(readings) / 10 AS stddev_temperature
FROM kept QUALIFY rounds = max(rounds) OVER (PARTITION BY station_id, month, element)
