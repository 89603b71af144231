SELECT DISTINCT
    topic,
    partition_no,
    msg_offset,
    CASE is_stats WHEN true THEN 'stats' WHEN false THEN 'entry' ELSE 'junk' END AS kind,
    kind = 'entry' AND topic != 'logs' OR kind = 'stats' AND topic != 'aggregated' AS misrouted
FROM topic_messages
LEFT JOIN json_records ON text = msg_value
