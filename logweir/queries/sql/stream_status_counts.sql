SELECT
    coalesce(status, 0) AS status,
    count(*) AS request_count,
    min(sent_at) AS first_seen,
    max(sent_at) AS last_seen
FROM topic_entries
GROUP BY ALL
