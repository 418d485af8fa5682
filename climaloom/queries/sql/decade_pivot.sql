SELECT decade,
    max(count) FILTER (anomaly_type = 'extreme_cold') AS extreme_cold,
    max(count) FILTER (anomaly_type = 'cold') AS cold,
    max(count) FILTER (anomaly_type = 'normal') AS normal,
    max(count) FILTER (anomaly_type = 'heat') AS heat,
    max(count) FILTER (anomaly_type = 'extreme_heat') AS extreme_heat
FROM class_counts WHERE decade IS NOT NULL GROUP BY decade
