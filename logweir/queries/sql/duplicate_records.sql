SELECT
    min(entry_id) AS first_entry_id,
    count(*) AS copies,
    count(DISTINCT collector) AS collector_count,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM access_log
GROUP BY remote_addr, request, status, response_time, user_agent, ts
HAVING count(*) > 1
