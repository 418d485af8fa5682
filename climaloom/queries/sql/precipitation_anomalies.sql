SELECT *, total_precip - expected_precip AS anomaly,
    CASE WHEN round(expected_precip, 9) > 0 THEN 100 * total_precip / expected_precip END AS pct_of_normal
FROM (
    SELECT station_id, year, month, count(*) AS n_observations, sum(precipitation) AS total_precip,
        sum(avg_precipitation) AS expected_precip
    FROM scored WHERE avg_precipitation IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)
