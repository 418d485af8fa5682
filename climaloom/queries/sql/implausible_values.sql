WITH same_for_a_week AS (
    SELECT station_id, element, date AS last_date FROM daily_values WHERE element <> 'PRCP'
    QUALIFY lag(date, 6) OVER (PARTITION BY station_id, element, value ORDER BY date) = date - 6
)
SELECT station_id, date, element, 'out_of_range' AS problem, value
FROM daily_values JOIN element_codes ON element = element_code WHERE value < lowest_reading OR value > highest_reading
UNION ALL
SELECT station_id, date, element, 'min_above_max', value
FROM daily_values SEMI JOIN (
    SELECT station_id, date FROM daily_values GROUP BY station_id, date
    HAVING max(value) FILTER (element = 'TMIN') > max(value) FILTER (element = 'TMAX')
) USING (station_id, date) WHERE element <> 'PRCP'
UNION ALL
SELECT station_id, date, element, 'stuck', value
FROM daily_values SEMI JOIN (
    SELECT station_id, element, last_date - back::INT AS date FROM same_for_a_week, range(7) AS days(back)
) USING (station_id, element, date)
