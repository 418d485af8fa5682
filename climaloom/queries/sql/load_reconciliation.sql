SELECT file_name, stored_bytes, coalesce(n, 0) AS n_lines, coalesce(bytes, 0)::BIGINT AS loaded_bytes,
    CASE WHEN stored_bytes IS NULL THEN 'not_listed' WHEN stored_bytes = loaded_bytes THEN 'ok'
        WHEN n_lines = 0 THEN 'not_loaded' ELSE 'size_differs' END AS status
FROM (
    SELECT object_key[7:] AS file_name, size_bytes AS stored_bytes
    FROM stored_objects WHERE regexp_full_match(object_key, 'daily/[^/]*\.dly')
) FULL JOIN (
    SELECT file_name, count(*) AS n, sum(strlen(line_text) + 1) AS bytes FROM station_lines GROUP BY ALL
) USING (file_name)
