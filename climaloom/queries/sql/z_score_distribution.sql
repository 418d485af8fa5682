WITH filled AS (
    SELECT decade, least(greatest(floor(2 * z), -10), 9)::INT AS bin, count(*) AS n
    FROM scored WHERE z IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)
SELECT decade, bin, coalesce(n, 0) AS count, coalesce(n, 0) / sum(n) OVER (PARTITION BY decade) AS share
FROM (SELECT DISTINCT decade, number::INT AS bin FROM filled, range(-10, 10) AS bins(number))
LEFT JOIN filled USING (decade, bin)
