SELECT station_id, date, element,
    CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS revision,
    old_value, new_value
FROM (
    SELECT station_id, date, element, max(value) FILTER (edition = 'loaded') AS old_value,
        max(value) FILTER (edition = 'merged') AS new_value
    FROM both_daily_values GROUP BY ALL
) WHERE old_value IS DISTINCT FROM new_value
