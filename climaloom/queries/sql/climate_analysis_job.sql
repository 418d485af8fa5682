SELECT 'lines' AS name, count(*) AS row_count FROM lines
UNION ALL SELECT 'observations', count(*) FROM observations
UNION ALL SELECT 'baseline', count(*) FROM baseline
UNION ALL SELECT 'anomalies', count(*) FROM scored
UNION ALL SELECT 'anomalies_by_decade', count(*) FROM class_counts
UNION ALL SELECT 'heat_cold_comparison', count(*) FROM heat_cold
UNION ALL SELECT 'temp_precip_yearly', count(*) FROM (SELECT DISTINCT year FROM station_months)
UNION ALL SELECT 'recent_anomalies', count(*) FROM scored WHERE year >= 2020
