SELECT 'anomalies_by_decade' AS collection, count(*) AS row_count FROM class_counts
UNION ALL SELECT 'heat_cold_comparison', count(*) FROM heat_cold
UNION ALL SELECT 'temp_precip_correlation', 1
