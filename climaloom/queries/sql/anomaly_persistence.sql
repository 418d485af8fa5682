WITH days AS (
    SELECT station_id, date, decade,
        CASE WHEN z > 2 THEN 'extreme_heat' WHEN z > 1 THEN 'heat'
            WHEN z < -2 THEN 'extreme_cold' WHEN z < -1 THEN 'cold' ELSE 'normal' END AS class
    FROM scored_daily WHERE element = 'TMAX' AND z IS NOT NULL
)
SELECT *, count / sum(count) OVER (PARTITION BY decade, from_type) AS probability
FROM (
    SELECT a.decade, a.class AS from_type, b.class AS to_type, count(*) AS count
    FROM days AS a JOIN days AS b ON a.station_id = b.station_id AND a.date + 1 = b.date GROUP BY ALL
)
