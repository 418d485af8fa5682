-- The terms that the statements in this folder share. Each statement is run as the body of this WITH clause.
WITH
slot_numbers AS (SELECT day::INT AS day FROM range(1, 32) AS numbers(day)),

-- Loaded lines and line updates, with their key read.
keyed_texts AS NOT MATERIALIZED (
    SELECT *,
        substr(line_text, 1, 11) AS station_id,
        try_cast(regexp_extract(substr(line_text, 12, 4), '^ *([+-]?[0-9]+) *$', 1) AS INT) AS year,
        try_cast(regexp_extract(substr(line_text, 16, 2), '^ *([+-]?[0-9]+) *$', 1) AS INT) AS month,
        substr(line_text, 18, 4) AS element
    FROM (FROM station_lines UNION ALL BY NAME SELECT DISTINCT * FROM line_updates)
),
lines AS (FROM keyed_texts WHERE line_id IS NOT NULL),
usable_updates AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, year, month, element ORDER BY issued_at, update_id) AS version
    FROM keyed_texts
    WHERE change_type IN ('upsert', 'delete') AND length(line_text) >= 21 AND year IS NOT NULL AND month IS NOT NULL
),
last_updates AS (
    FROM usable_updates QUALIFY version = max(version) OVER (PARTITION BY station_id, year, month, element)
),
merged_lines AS (
    FROM lines ANTI JOIN last_updates USING (station_id, year, month, element)
    UNION ALL BY NAME
    FROM last_updates WHERE change_type = 'upsert'
),

-- The names starting with both_ cover two editions of the data: as loaded, and merged with the updates.
both_lines AS NOT MATERIALIZED (
    SELECT *, line_id IS NOT DISTINCT FROM max(line_id) OVER same_key AS is_latest
    FROM (SELECT 'loaded' AS edition, * FROM lines UNION ALL BY NAME SELECT 'merged' AS edition, * FROM merged_lines)
    WINDOW same_key AS (PARTITION BY edition, station_id, year, month, element)
),
both_slots AS NOT MATERIALIZED (
    SELECT edition, line_id, is_latest, station_id, year, month, day, element,
        (10 * floor(year / 10))::INT AS decade,
        CASE WHEN year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12 THEN
            CASE WHEN day <= day(last_day(make_date(year, month, 1))) THEN make_date(year, month, day) END
        END AS date,
        try_cast(regexp_extract(substr(line_text, 14 + 8 * day, 5), '^ *([+-]?[0-9]+) *$', 1) AS INT) AS raw,
        nullif(raw, -9999) AS value,
        nullif(replace(substr(line_text, 19 + 8 * day, 1), ' ', ''), '') AS mflag,
        nullif(replace(substr(line_text, 20 + 8 * day, 1), ' ', ''), '') AS qflag,
        nullif(replace(substr(line_text, 21 + 8 * day, 1), ' ', ''), '') AS sflag
    FROM both_lines, slot_numbers
),
both_observations AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN element <> 'PRCP' THEN value / 10 END AS temperature,
        CASE WHEN element = 'PRCP' THEN value / 10 END AS precipitation
    FROM both_slots WHERE element IN ('TMAX', 'TMIN', 'PRCP') AND value IS NOT NULL
),
both_daily_values AS NOT MATERIALIZED (FROM both_observations WHERE is_latest AND date IS NOT NULL AND qflag IS NULL),
both_baselines AS NOT MATERIALIZED (
    SELECT edition, station_id, month, day, element,
        count(*) AS n_observations,
        CASE WHEN element <> 'PRCP' THEN avg(value) / 10 END AS avg_temperature,
        CASE WHEN element = 'PRCP' THEN avg(value) / 10 END AS avg_precipitation,
        CASE WHEN element <> 'PRCP' THEN stddev_samp(value) / 10 END AS stddev_temperature
    FROM both_observations WHERE year BETWEEN 1981 AND 2010 GROUP BY edition, station_id, month, day, element
),
both_scored AS NOT MATERIALIZED (
    SELECT *,
        temperature - avg_temperature AS anomaly,
        anomaly / nullif(stddev_temperature, 0) AS z_score,
        round(z_score, 9) AS z,
        CASE WHEN z > 2 THEN 'extreme_heat' WHEN z > 1 THEN 'heat'
            WHEN z < -2 THEN 'extreme_cold' WHEN z < -1 THEN 'cold' ELSE 'normal' END AS anomaly_type
    FROM both_observations LEFT JOIN both_baselines USING (edition, station_id, month, day, element)
),
slots AS (FROM both_slots WHERE edition = 'loaded'),
observations AS (FROM both_observations WHERE edition = 'loaded'),
daily_values AS (FROM both_daily_values WHERE edition = 'loaded'),
baseline AS (SELECT * EXCLUDE (edition) FROM both_baselines WHERE edition = 'loaded'),
scored AS (FROM both_scored WHERE edition = 'loaded'),

class_counts AS (SELECT decade, anomaly_type, count(*) AS count FROM scored GROUP BY ALL),
heat_cold AS (
    SELECT decade,
        count(*) FILTER (z > 1) AS heat_count,
        count(*) FILTER (z < -1) AS cold_count,
        avg(anomaly) FILTER (z > 1) AS avg_heat_anomaly,
        avg(anomaly) FILTER (z < -1) AS avg_cold_anomaly,
        floor(100 * heat_count / nullif(cold_count, 0) + 0.5) / 100 AS ratio
    FROM scored WHERE abs(z) > 1 GROUP BY decade
),
station_months AS (
    SELECT station_id, year, month,
        avg(value) FILTER (element = 'TMAX') / 10 AS avg_tmax,
        sum(value) FILTER (element = 'PRCP') / 10 AS total_precip
    FROM observations GROUP BY ALL HAVING avg_tmax IS NOT NULL AND total_precip IS NOT NULL
),

-- Daily temperatures against the 1981-2010 daily values of their calendar day.
scored_daily AS (
    SELECT *, temperature - mean AS anomaly, round(anomaly / nullif(deviation, 0), 9) AS z
    FROM daily_values JOIN (
        SELECT station_id, month, day, element, avg(value) / 10 AS mean, stddev_samp(value) / 10 AS deviation
        FROM daily_values WHERE element <> 'PRCP' AND year BETWEEN 1981 AND 2010 GROUP BY ALL
    ) USING (station_id, month, day, element)
),
monthly_means AS (
    SELECT station_id, element, year, month, count(*)::INT AS n_days, avg(value) / 10 AS mean_temperature
    FROM daily_values WHERE element <> 'PRCP' GROUP BY ALL HAVING n_days >= 20
),
monthly_anomalies AS (
    SELECT *, mean_temperature - normal AS anomaly
    FROM monthly_means LEFT JOIN (
        SELECT station_id, element, month, avg(mean_temperature) AS normal
        FROM monthly_means WHERE year BETWEEN 1981 AND 2010 GROUP BY ALL HAVING count(*) >= 5
    ) USING (station_id, element, month)
),
tmax_anomalies AS (
    SELECT station_id, year, month, anomaly FROM monthly_anomalies WHERE element = 'TMAX' AND anomaly IS NOT NULL
),

located AS (
    SELECT *,
        least(5 * floor(latitude / 5), 85)::INT AS cell_lat,
        CASE WHEN longitude = 180 THEN -180 ELSE 5 * floor(longitude / 5) END::INT AS cell_lon
    FROM stations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
distances AS (
    SELECT a.station_id, b.station_id AS neighbour_id,
        2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
        ))) AS distance_km,
        round(distance_km, 3) AS km
    FROM located AS a JOIN located AS b ON a.station_id <> b.station_id
),
cell_months AS (
    SELECT cell_lat, cell_lon, year, month, count(*) AS n_stations, avg(anomaly) AS anomaly
    FROM tmax_anomalies JOIN located USING (station_id) GROUP BY ALL
),

reports AS (SELECT DISTINCT *, nullif(reading, -9999) / 10 AS measured FROM daily_reports),
current_reports AS (
    FROM reports WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND element_code IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY station_id, obs_date, element_code ORDER BY received_at DESC, report_id DESC) = 1
),
scored_reports AS (
    SELECT r.*, (measured - avg_temperature) / nullif(stddev_temperature, 0) AS z_score, round(z_score, 9) AS z
    FROM reports AS r JOIN baseline AS b
        ON b.station_id = r.station_id AND b.element = element_code
        AND b.month = month(obs_date) AND b.day = day(obs_date)
)
