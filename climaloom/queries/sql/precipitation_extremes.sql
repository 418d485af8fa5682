WITH rain AS (FROM daily_values WHERE precipitation >= 0),
five_days AS (
    SELECT station_id, year, sum(precipitation) OVER stretch AS total FROM rain
    WINDOW stretch AS (PARTITION BY station_id, year ORDER BY dayofyear(date) RANGE 4 PRECEDING)
    QUALIFY count(*) OVER stretch = 5
), spells AS (
    SELECT station_id, year, count(*) AS length FROM (
        SELECT *, dayofyear(date) - row_number() OVER (PARTITION BY station_id, year ORDER BY date) AS run
        FROM rain WHERE precipitation < 1
    ) GROUP BY station_id, year, run
)
SELECT * REPLACE (coalesce(longest_dry_spell, 0)::INT AS longest_dry_spell)
FROM (
    SELECT station_id, year, count(*)::INT AS n_days, sum(precipitation) AS total_precip,
        (count(*) FILTER (precipitation >= 1))::INT AS wet_days, max(precipitation) AS max_1day
    FROM rain GROUP BY ALL HAVING n_days >= 300
)
LEFT JOIN (SELECT station_id, year, max(total) AS max_5day FROM five_days GROUP BY ALL) USING (station_id, year)
LEFT JOIN (SELECT station_id, year, max(length) AS longest_dry_spell FROM spells GROUP BY ALL) USING (station_id, year)
