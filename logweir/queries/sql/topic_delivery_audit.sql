WITH steps AS (
    SELECT *, greatest(msg_offset - lag(msg_offset) OVER by_offset - 1, 0) AS gap
    FROM topic_messages
    WINDOW by_offset AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
)
SELECT
    topic,
    partition_no,
    count(DISTINCT msg_offset) AS message_count,
    count(*) - message_count AS redelivered_rows,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS gap_count,
    last_offset - first_offset + 1 - message_count AS missing_offsets,
    max(gap) AS largest_gap
FROM steps
GROUP BY topic, partition_no
