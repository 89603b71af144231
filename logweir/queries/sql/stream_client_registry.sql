SELECT
    remote_addr,
    count(*) AS request_count,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    last(request ORDER BY ts, entry_id) AS last_request,
    last(status ORDER BY ts, entry_id) AS last_status,
    last(user_agent ORDER BY ts, entry_id) AS last_user_agent
FROM access_log
WHERE remote_addr IS NOT NULL AND ts IS NOT NULL
GROUP BY remote_addr
