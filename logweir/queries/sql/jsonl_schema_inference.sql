SELECT
    key AS field_name,
    json_type,
    count(*) AS record_count,
    count(DISTINCT file_name) AS file_count
FROM log_lines
JOIN json_members ON text = raw_line
GROUP BY ALL
