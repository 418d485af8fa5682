SELECT station_id, month, count(*)::INT AS n_years,
    CASE WHEN count(DISTINCT avg_tmax) > 1 AND count(DISTINCT total_precip) > 1
        THEN corr(avg_tmax, total_precip) END AS correlation,
    CASE WHEN count(DISTINCT avg_tmax) > 1 THEN regr_slope(total_precip, avg_tmax) END AS slope
FROM station_months WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL HAVING n_years >= 10
