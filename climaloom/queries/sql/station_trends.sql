WITH years AS (
    SELECT station_id, year, avg(anomaly) AS anomaly FROM tmax_anomalies GROUP BY ALL HAVING count(*) >= 9
)
FROM (
    SELECT station_id, count(*)::INT AS n_years, min(year) AS first_year, max(year) AS last_year,
        10 * regr_slope(anomaly, year) AS trend
    FROM years GROUP BY ALL HAVING n_years >= 10
) JOIN (
    SELECT station_id, 10 * median((b.anomaly - a.anomaly) / (b.year - a.year)) AS robust_trend,
        sum(sign(round(b.anomaly - a.anomaly, 9)))::INT AS kendall_s
    FROM years AS a JOIN years AS b USING (station_id) WHERE a.year < b.year GROUP BY ALL
) USING (station_id)
