WITH nights AS (
    SELECT station_id, date, value,
        CASE WHEN latitude >= 0 THEN make_date(year, 1, 1) ELSE make_date(year - (month < 7)::INT, 7, 1) END AS start
    FROM daily_values JOIN located USING (station_id) WHERE element = 'TMIN'
)
SELECT station_id, year(start)::INT AS year, count(*)::INT AS n_days,
    max(date) FILTER (value < 0 AND date < start + INTERVAL 6 MONTH) AS last_frost,
    min(date) FILTER (value < 0 AND date >= start + INTERVAL 6 MONTH) AS first_frost,
    (coalesce(first_frost, (start + INTERVAL 1 YEAR)::DATE) - coalesce(last_frost + 1, start))::INT AS frost_free_days
FROM nights GROUP BY station_id, start HAVING n_days >= 300
