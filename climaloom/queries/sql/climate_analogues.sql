WITH climates AS (
    SELECT station_id, is_recent, list(mean ORDER BY element, month) AS means FROM (
        SELECT station_id, year >= 2020 AS is_recent, element, month, avg(value) / 10 AS mean FROM daily_values
        WHERE element <> 'PRCP' AND (year >= 2020 OR year BETWEEN 1981 AND 2010) GROUP BY ALL HAVING count(*) >= 50
    ) GROUP BY ALL HAVING count(*) = 24
), gaps AS (
    SELECT now.station_id, past.station_id AS neighbour_id, list_distance(now.means, past.means) / sqrt(24) AS gap
    FROM climates AS now JOIN climates AS past ON now.is_recent AND NOT past.is_recent
)
SELECT station_id, (row_number() OVER (PARTITION BY station_id ORDER BY gap, neighbour_id))::INT AS rank,
    neighbour_id AS analogue_id, gap, distance_km, own_gap
FROM gaps
LEFT JOIN distances USING (station_id, neighbour_id)
LEFT JOIN (SELECT station_id, gap AS own_gap FROM gaps WHERE station_id = neighbour_id) USING (station_id)
WHERE station_id <> neighbour_id QUALIFY rank <= 5
