SELECT decade, anomaly_type, count(*) FILTER (edition = 'loaded') AS count_before,
    count(*) FILTER (edition = 'merged') AS count_after
FROM both_scored GROUP BY ALL
