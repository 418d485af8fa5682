WITH days AS (
    SELECT *, dayofyear(make_date(1999, month, if(month = 2 AND day = 29, 28, day))) % 365 AS place
    FROM daily_values WHERE element <> 'PRCP'
), pools AS (
    SELECT station_id, element, (place + shift + 365) % 365 AS place, list(value ORDER BY value) AS pool, count(*) AS n
    FROM days, range(-2, 3) AS shifts(shift) WHERE year BETWEEN 1981 AND 2010 GROUP BY 1, 2, 3 HAVING n >= 25
), thresholds AS (
    SELECT station_id, element, place, pool[ceil(n / 10)::INT] AS low, pool[ceil(9 * n / 10)::INT] AS high FROM pools
)
SELECT station_id, element, year, count(*)::INT AS n_days,
    (count(*) FILTER (value > high))::INT AS warm_days, (count(*) FILTER (value < low))::INT AS cool_days
FROM days JOIN thresholds USING (station_id, element, place) GROUP BY ALL
