SELECT *, (gap_end - gap_start + 1)::INT AS n_days
FROM (
    SELECT station_id, element, lag(date) OVER (PARTITION BY station_id, element ORDER BY date) + 1 AS gap_start,
        date - 1 AS gap_end
    FROM daily_values
) WHERE n_days >= 7
