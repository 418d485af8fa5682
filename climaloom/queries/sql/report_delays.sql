WITH timed AS (
    SELECT report_id, substr(station_id, 1, 2) AS country_code, count(*) AS n_deliveries,
        (floor(epoch(received_at) / 86400) - epoch(obs_date) / 86400)::INT AS delay
    FROM daily_reports WHERE station_id IS NOT NULL AND obs_date IS NOT NULL GROUP BY ALL
)
SELECT country_code, count(*) AS n_reports, sum(n_deliveries - 1)::BIGINT AS n_repeats,
    count(*) FILTER (delay < 0) AS n_future,
    quantile_cont(delay::DOUBLE, 0.5) FILTER (delay >= 0) AS median_days,
    quantile_cont(delay::DOUBLE, 0.99) FILTER (delay >= 0) AS p99_days,
    max(delay) FILTER (delay >= 0) AS max_days
FROM timed GROUP BY country_code
