SELECT report_id, station_id, obs_date, element_code, measured AS temperature, z_score,
    if(z > 0, 'extreme_heat', 'extreme_cold') AS anomaly_type
FROM scored_reports WHERE abs(z) > 2
