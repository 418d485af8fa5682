WITH wet_days AS (
    SELECT station_id, date, (2 * floor(sum(value) FILTER (element <> 'PRCP') / 40))::INT AS bin_start,
        max(precipitation) AS rain
    FROM daily_values GROUP BY station_id, date HAVING count(*) = 3 AND rain BETWEEN 1 AND 2000
), bins AS (
    SELECT station_id, bin_start, count(*)::INT AS n_days,
        list(rain ORDER BY rain)[ceil(95 * count(*) / 100)::INT] AS heavy_precip
    FROM wet_days GROUP BY station_id, bin_start HAVING n_days >= 50
)
SELECT *,
    CASE WHEN count(*) OVER station >= 3 THEN 100 * (exp(regr_slope(ln(heavy_precip), bin_start) OVER station) - 1) END
        AS pct_per_degree
FROM bins WINDOW station AS (PARTITION BY station_id)
