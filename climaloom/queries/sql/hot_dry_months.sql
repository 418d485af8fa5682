WITH months AS (
    SELECT station_id, decade, year, month, avg(temperature) AS tmax, avg(precipitation) AS prcp
    FROM daily_values WHERE element = 'TMAX' OR precipitation >= 0
    GROUP BY ALL HAVING count(temperature) >= 20 AND count(precipitation) >= 20
), judged AS (
    SELECT decade, round(tmax - normal_tmax, 9) > 1 AS hot, round(prcp - normal_prcp / 2, 9) < 0 AS dry
    FROM months JOIN (
        SELECT station_id, month, avg(tmax) AS normal_tmax, avg(prcp) AS normal_prcp
        FROM months WHERE year BETWEEN 1981 AND 2010 GROUP BY ALL HAVING count(*) >= 5
    ) USING (station_id, month)
)
SELECT decade, count(*) AS n_months, count(*) FILTER (hot) AS hot_months, count(*) FILTER (dry) AS dry_months,
    count(*) FILTER (hot AND dry) AS hot_dry_months,
    hot_dry_months * n_months / nullif(hot_months * dry_months, 0) AS dependence
FROM judged GROUP BY decade
