SELECT
    partition_no,
    msg_offset,
    sent_at,
    remote_addr,
    coalesce(request, '') AS request,
    coalesce(status, 0) AS status,
    coalesce(response_time, 0) AS response_time,
    user_agent,
    ts
FROM topic_entries
