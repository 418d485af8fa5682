WITH taken AS (
    SELECT station_id, year(obs_date)::INT AS year, month(obs_date)::INT AS month, element_code AS element,
        day(obs_date) AS day, reading
    FROM current_reports
    WHERE regexp_full_match(station_id, '[A-Za-z0-9]{11}') AND regexp_full_match(element_code, '[A-Za-z0-9]{4}')
        AND year(obs_date) BETWEEN 1000 AND 9999 AND reading BETWEEN -9998 AND 99999
)
SELECT station_id, year, month, element,
    printf('%s%04d%02d%s', station_id, year, month, element)
        || string_agg(printf('%5d   ', coalesce(reading, -9999)), '' ORDER BY day) AS line_text
FROM (SELECT DISTINCT station_id, year, month, element, slot_numbers.day FROM taken, slot_numbers)
LEFT JOIN taken USING (station_id, year, month, element, day)
GROUP BY station_id, year, month, element
