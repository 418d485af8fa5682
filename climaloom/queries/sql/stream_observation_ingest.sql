SELECT station_id, element, count(*) AS n_observations, count(*) - count(date) AS n_undated,
    min(date) AS first_date, max(date) AS last_date, sum(value)::BIGINT AS value_sum
FROM observations GROUP BY ALL
