WITH maxima AS (
    SELECT station_id, year, max(precipitation) AS wettest
    FROM daily_values WHERE precipitation BETWEEN 0 AND 2000 GROUP BY ALL HAVING count(*) >= 300
), fits AS (
    SELECT station_id, count(DISTINCT a.year)::INT AS n_years, avg(a.wettest) AS mean,
        avg(abs(a.wettest - b.wettest)) / (2 * ln(2)) AS scale
    FROM maxima AS a JOIN maxima AS b USING (station_id) WHERE a.year <> b.year GROUP BY ALL HAVING n_years >= 10
)
SELECT station_id, n_years, mean - 0.5772156649 * scale AS location, scale,
    location - scale * ln(-ln(1 - 1 / 10)) AS level_10, location - scale * ln(-ln(1 - 1 / 100)) AS level_100
FROM fits
