SELECT decade, outcome, count(*) AS count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY decade) AS percentage
FROM (
    SELECT decade,
        CASE WHEN element = 'PRCP' THEN 'precipitation' WHEN n_observations IS NULL THEN 'no_baseline'
            WHEN n_observations = 1 THEN 'single_value' WHEN stddev_temperature = 0 THEN 'no_spread'
            ELSE 'scored' END AS outcome
    FROM scored
)
GROUP BY decade, outcome
