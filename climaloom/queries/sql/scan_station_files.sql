SELECT file_name, count(*) AS n_lines, sum(length(line_text))::BIGINT AS n_chars,
    max(length(line_text))::INT AS longest_line
FROM station_lines GROUP BY ALL
