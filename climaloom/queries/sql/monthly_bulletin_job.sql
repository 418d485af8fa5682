WITH history AS (
    SELECT station_id, element, date, temperature FROM daily_values WHERE element <> 'PRCP'
), extended AS (
    SELECT *, false AS added FROM history
    UNION ALL
    SELECT *, true FROM (
        SELECT station_id, element_code AS element, obs_date AS date, measured FROM current_reports
        WHERE element_code IN ('TMAX', 'TMIN') AND measured IS NOT NULL AND epoch(obs_date) <= epoch(received_at)
    ) ANTI JOIN history USING (station_id, element, date)
), means AS (
    SELECT station_id, element, year(date)::INT AS year, month(date)::INT AS month,
        avg(temperature) AS mean, bool_or(added) AS added
    FROM extended GROUP BY ALL HAVING count(*) >= 20
), by_country AS (
    SELECT station_id[:2] AS country_code, element, year, month,
        count(*) AS n_stations, avg(mean - normal) AS anomaly, bool_or(added) AS added
    FROM means JOIN (
        SELECT station_id, element, month, avg(mean) AS normal
        FROM means WHERE year BETWEEN 1981 AND 2010 GROUP BY ALL HAVING count(*) >= 5
    ) USING (station_id, element, month) GROUP BY ALL
)
SELECT now.country_code, now.element, now.year, now.month, country_name, now.n_stations, now.anomaly,
    count(past.year)::INT AS n_earlier,
    (1 + count(*) FILTER (round(past.anomaly, 9) > round(now.anomaly, 9)))::INT AS rank,
    max(past.year) FILTER (round(past.anomaly, 9) > round(now.anomaly, 9)) AS warmest_since
FROM by_country AS now
LEFT JOIN countries USING (country_code)
LEFT JOIN by_country AS past
    ON (past.country_code, past.element, past.month) = (now.country_code, now.element, now.month)
    AND past.year < now.year
WHERE now.added GROUP BY ALL
