WITH trends AS (
    SELECT station_id, element, regr_slope(anomaly, year) AS trend
    FROM scored_daily WHERE z IS NOT NULL GROUP BY ALL HAVING count(DISTINCT year) >= 20
)
SELECT decade, element, kind,
    count(*) AS n_values,
    count(*) FILTER (side * z > 2) AS count,
    count(*) FILTER (side * round((anomaly - trend * (year - 1981)) / deviation, 9) > 2) AS count_without_warming,
    "count" / nullif(count_without_warming, 0) AS probability_ratio,
    1 - count_without_warming / nullif("count", 0) AS attributable_fraction
FROM scored_daily JOIN trends USING (station_id, element),
    (VALUES ('extreme_heat', 1), ('extreme_cold', -1)) AS kinds(kind, side)
WHERE z IS NOT NULL GROUP BY decade, element, kind
