SELECT station_id, min(received_at) AS first_received, max(received_at) AS last_received, count(*) AS n_reports
FROM (
    SELECT *, count(*) FILTER (silence > 48 * 3600e6) OVER (PARTITION BY station_id ORDER BY received_at) AS session
    FROM (
        SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER in_time AS silence
        FROM reports WHERE station_id IS NOT NULL WINDOW in_time AS (PARTITION BY station_id ORDER BY received_at)
    )
) GROUP BY station_id, session
