SELECT
    file_name,
    count(*) AS line_count,
    count(*) FILTER (regexp_full_match(raw_line, '[ \t]*')) AS blank_lines,
    count(text) AS record_count,
    line_count - blank_lines - record_count AS malformed_lines,
    record_count - count(ts) AS untimed_records,
    min(ts) AS first_ts,
    max(ts) AS last_ts
FROM log_lines
LEFT JOIN json_records ON text = raw_line
GROUP BY file_name
