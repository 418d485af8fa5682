SELECT level, CASE level WHEN 'country' THEN station_id[:2] WHEN 'continent' THEN coalesce(continent, 'unknown')
        ELSE 'all' END AS area,
    decade, count(*) FILTER (z > 1) AS heat_count, count(*) FILTER (z < -1) AS cold_count,
    floor(100 * heat_count / nullif(cold_count, 0) + 0.5) / 100 AS ratio
FROM scored LEFT JOIN countries ON country_code = station_id[:2],
    (VALUES ('country'), ('continent'), ('world')) AS levels(level)
WHERE abs(z) > 1 AND decade IS NOT NULL GROUP BY level, area, decade
