SELECT station_id, year, month, element, update_id, issued_at, change_type = 'delete' AS deleted,
    CASE WHEN NOT deleted THEN line_text END AS line_text
FROM last_updates
