WITH RECURSIVE hot AS (
    SELECT *, row_number() OVER (ORDER BY date, cell_lat, cell_lon) AS id FROM (
        SELECT date, cell_lat, cell_lon FROM scored_daily JOIN located USING (station_id)
        WHERE element = 'TMAX' AND z IS NOT NULL
        GROUP BY date, cell_lat, cell_lon HAVING 2 * count(*) FILTER (z > 2) >= count(*)
    )
), touching AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM hot AS a, hot AS b,
        (VALUES (1, 0, 0), (-1, 0, 0), (0, 5, 0), (0, -5, 0), (0, 0, 5), (0, 0, -5)) AS steps(days, north, east)
    WHERE b.date = a.date + days AND b.cell_lat = a.cell_lat + north
        AND b.cell_lon = (a.cell_lon + east + 540) % 360 - 180
), reached AS (
    SELECT id, id AS other FROM hot
    UNION
    SELECT reached.id, touching.other FROM reached JOIN touching ON reached.other = touching.id
), members AS (SELECT id, min(other) AS first_id FROM reached GROUP BY id)
SELECT opening.date AS start_date, opening.cell_lat, opening.cell_lon, max(hot.date) AS end_date,
    count(DISTINCT (hot.cell_lat, hot.cell_lon))::INT AS n_cells, count(*) AS n_cell_days
FROM members JOIN hot USING (id) JOIN hot AS opening ON opening.id = first_id GROUP BY ALL
