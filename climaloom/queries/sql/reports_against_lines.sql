WITH reported AS (
    SELECT station_id, obs_date AS date, element_code AS element, reading::BIGINT AS reading
    FROM current_reports WHERE element_code IN ('TMAX', 'TMIN', 'PRCP') AND reading <> -9999
),
recorded AS (SELECT station_id, date, element, value FROM both_daily_values WHERE edition = 'merged')
SELECT station_id, year(date)::INT AS year, month(date)::INT AS month, element,
    count(*) FILTER (reading = value)::INT AS n_agreeing,
    count(*) FILTER (reading <> value)::INT AS n_differing,
    count(*) FILTER (value IS NULL)::INT AS n_only_reported,
    count(*) FILTER (reading IS NULL)::INT AS n_only_in_line,
    max(abs(reading - value)) / 10 AS largest_difference
FROM reported FULL JOIN recorded USING (station_id, date, element)
GROUP BY 1, 2, 3, 4 HAVING count(reading) > 0
