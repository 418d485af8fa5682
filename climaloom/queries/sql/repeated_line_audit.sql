WITH versions AS (
    SELECT station_id, year, month, element, count(*) AS n_lines, count(DISTINCT readings) AS n_versions,
        max(line_id) AS last_line_id
    FROM (
        SELECT line_id, station_id, year, month, element, list(value ORDER BY day) AS readings FROM slots GROUP BY ALL
    )
    GROUP BY ALL HAVING n_lines > 1
), conflicts AS (
    SELECT station_id, year, month, element, (count(*) FILTER (n_values > 1))::INT AS conflicting_days
    FROM (SELECT station_id, year, month, element, day, count(DISTINCT value) AS n_values FROM slots GROUP BY ALL)
    GROUP BY ALL
)
SELECT station_id, year, month, element, n_lines, n_versions, conflicting_days, last_line_id
FROM versions JOIN conflicts USING (station_id, year, month, element)
