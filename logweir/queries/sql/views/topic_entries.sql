-- The distinct messages of the entry topic that are entries, with their fields.
SELECT DISTINCT *
FROM topic_messages
JOIN json_records ON text = msg_value
WHERE topic = 'logs' AND NOT is_stats
