SELECT regexp_extract(object_key, '^[^/]*/') AS prefix,
    count(*) AS n_objects,
    count(*) FILTER (is_station_file) AS n_station_files,
    count(*) FILTER (is_station_file AND size_bytes = 0) AS n_empty_files,
    sum(size_bytes)::BIGINT AS total_bytes,
    max(modified_at) AS last_modified
FROM (SELECT *, regexp_full_match(object_key, '([^/]*/)?[^/]*\.dly') AS is_station_file FROM stored_objects)
GROUP BY ALL
