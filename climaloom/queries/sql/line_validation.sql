FROM (
    SELECT line_id, file_name,
        CASE WHEN rtrim(line_text, ' ') = '' THEN 'blank'
            WHEN length(rtrim(line_text, ' ')) NOT BETWEEN 266 AND 269 THEN 'bad_length'
            WHEN station_id || '.dly' <> file_name THEN 'bad_station'
            WHEN coalesce(year, 0) < 1000 THEN 'bad_year'
            WHEN coalesce(month, 0) NOT BETWEEN 1 AND 12 THEN 'bad_month'
            WHEN element NOT IN (SELECT element_code FROM element_codes) THEN 'unknown_element'
            WHEN line_id IN (SELECT line_id FROM slots WHERE raw IS NULL) THEN 'bad_value'
            WHEN line_id IN (SELECT line_id FROM slots WHERE value IS NOT NULL AND date IS NULL) THEN 'impossible_day'
        END AS reason,
        line_text
    FROM lines
) WHERE reason IS NOT NULL
