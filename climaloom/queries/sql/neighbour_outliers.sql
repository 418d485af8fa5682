WITH days AS (SELECT station_id, date, anomaly FROM scored_daily WHERE element = 'TMAX'),
neighbours AS (
    SELECT station_id, neighbour_id FROM distances WHERE km <= 300 AND neighbour_id IN (SELECT station_id FROM days)
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY km, neighbour_id) <= 5
)
FROM days JOIN (
    SELECT neighbours.station_id, date, median(anomaly) AS neighbour_median, count(*)::INT AS n_neighbours
    FROM neighbours JOIN days ON days.station_id = neighbour_id GROUP BY ALL
) USING (station_id, date)
WHERE n_neighbours >= 2 AND round(abs(anomaly - neighbour_median), 9) > 6
