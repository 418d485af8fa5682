SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS n_days,
    max(measured) AS peak_temperature
FROM (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY station_id ORDER BY obs_date))::INT AS run
    FROM scored_reports SEMI JOIN current_reports USING (report_id) WHERE element_code = 'TMAX' AND z > 1
) GROUP BY station_id, run HAVING count(*) >= 3
