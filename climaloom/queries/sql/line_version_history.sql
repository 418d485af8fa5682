SELECT station_id, year, month, element, version::INT AS version, line_text, issued_at AS valid_from,
    lead(issued_at) OVER (PARTITION BY station_id, year, month, element ORDER BY version) AS valid_to
FROM (
    SELECT station_id, year, month, element, 0 AS version, arg_max(line_text, line_id) AS line_text
    FROM lines WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    FROM usable_updates
) QUALIFY change_type IS DISTINCT FROM 'delete'
