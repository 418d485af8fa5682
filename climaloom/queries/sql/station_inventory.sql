SELECT station_id, element, station_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
    count(DISTINCT year)::INT AS n_years,
    (count(DISTINCT year) FILTER (year BETWEEN 1981 AND 2010))::INT AS baseline_years,
    n_days / (last_date - first_date + 1) AS completeness
FROM daily_values LEFT JOIN stations USING (station_id) GROUP BY station_id, element, station_name
