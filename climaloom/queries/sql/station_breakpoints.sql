WITH placed AS (FROM tmax_anomalies JOIN located USING (station_id)),
differences AS (
    SELECT a.station_id, year, month, a.anomaly - avg(b.anomaly) AS difference
    FROM placed AS a JOIN placed AS b USING (cell_lat, cell_lon, year, month)
    WHERE a.station_id <> b.station_id GROUP BY a.station_id, year, month, a.anomaly
), splits AS (
    SELECT *, count(*) OVER (PARTITION BY station_id) AS n, count(*) OVER earlier AS k,
        avg(difference) OVER later - avg(difference) OVER earlier AS shift
    FROM differences
    WINDOW earlier AS (PARTITION BY station_id ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY station_id ORDER BY year, month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT station_id, n::INT AS n_months, year AS break_year, month AS break_month,
    shift, shift ^ 2 * k * (n - k) / n AS score
FROM splits WHERE k >= 24 AND n - k >= 24
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY round(score, 9) DESC, k) = 1
