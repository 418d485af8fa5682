SELECT year, count(*) FILTER (element = 'TMAX') AS eligible_tmax,
    count(*) FILTER (element = 'TMAX' AND value > highest) AS record_highs,
    count(*) FILTER (element = 'TMIN') AS eligible_tmin,
    count(*) FILTER (element = 'TMIN' AND value < lowest) AS record_lows,
    record_highs / nullif(record_lows, 0) AS ratio
FROM (
    SELECT *, count(*) OVER earlier AS n_earlier, max(value) OVER earlier AS highest, min(value) OVER earlier AS lowest
    FROM daily_values WHERE element <> 'PRCP'
    WINDOW earlier AS (
        PARTITION BY station_id, element, month, day ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
) WHERE n_earlier >= 10 GROUP BY year
