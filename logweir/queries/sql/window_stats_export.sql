SELECT
    topic,
    partition_no,
    msg_offset,
    max(as_rfc3339) FILTER (key = 'start') AS window_start,
    max(as_rfc3339) FILTER (key = 'end') AS window_end,
    max(as_integer) FILTER (key = 'total_requests') AS total_requests,
    max(as_number) FILTER (key = 'avg_response_time') AS avg_response_time,
    max(as_number) FILTER (key = 'max_response_time') AS max_response_time,
    max(as_number) FILTER (key = 'min_response_time') AS min_response_time,
    max(as_integer) FILTER (key = 'status_2xx') AS status_2xx,
    max(as_integer) FILTER (key = 'status_3xx') AS status_3xx,
    max(as_integer) FILTER (key = 'status_4xx') AS status_4xx,
    max(as_integer) FILTER (key = 'status_5xx') AS status_5xx,
    max(as_integer) FILTER (key = 'unique_ips') AS unique_ips,
    max(as_text) FILTER (key = 'top_path') AS top_path
FROM topic_messages
JOIN json_members ON text = msg_value
GROUP BY topic, partition_no, msg_offset
HAVING bool_or(key = 'total_requests' AND json_type != 'null')
