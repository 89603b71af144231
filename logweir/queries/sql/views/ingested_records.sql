-- The records of the files and of the entry topic, each with where and when it came in.
SELECT
    'file' AS source,
    row_number() OVER in_file AS source_offset,
    file_name AS collector,
    coalesce(max(ts) OVER in_file, to_timestamp(0)) AS received_at,
    remote_addr, request, status, response_time, user_agent, ts
FROM log_lines
LEFT JOIN json_records ON text = raw_line
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_id)
QUALIFY text IS NOT NULL
UNION ALL
SELECT
    'topic', msg_offset, 'logs/' || partition_no, sent_at,
    remote_addr, request, status, response_time, user_agent, ts
FROM topic_entries
