-- Each object with its record fields, and whether it holds window statistics.
SELECT
    text,
    count(*) FILTER (key = 'total_requests' AND json_type != 'null') > 0 AS is_stats,
    max(as_text) FILTER (key = 'remote_addr') AS remote_addr,
    max(as_text) FILTER (key = 'request') AS request,
    try_cast(max(as_integer) FILTER (key = 'status') AS INTEGER) AS status,
    max(as_number) FILTER (key = 'response_time') AS response_time,
    max(as_text) FILTER (key = 'user_agent') AS user_agent,
    max(as_instant) FILTER (key = 'timestamp') AS ts
FROM json_objects
LEFT JOIN json_members USING (text)
GROUP BY text
