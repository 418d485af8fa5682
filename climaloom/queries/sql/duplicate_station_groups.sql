WITH RECURSIVE months AS (
    SELECT DISTINCT station_id, year, month, element,
        string_agg(coalesce(value, -9999)::VARCHAR, ',' ORDER BY day) AS readings
    FROM slots WHERE element IN ('TMAX', 'TMIN')
    GROUP BY line_id, station_id, year, month, element HAVING count(value) >= 20 AND count(DISTINCT value) >= 5
), links AS (
    SELECT DISTINCT a.station_id, b.station_id AS other
    FROM months AS a JOIN months AS b USING (year, month, element, readings) WHERE a.station_id <> b.station_id
), reached AS (
    FROM links UNION SELECT reached.station_id, links.other FROM reached JOIN links ON reached.other = links.station_id
)
SELECT station_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY station_id
