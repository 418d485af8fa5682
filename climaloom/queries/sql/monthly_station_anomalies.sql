FROM monthly_anomalies
