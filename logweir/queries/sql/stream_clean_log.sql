SELECT DISTINCT remote_addr, request, status, response_time, user_agent, ts
FROM topic_entries
WHERE remote_addr IS NOT NULL AND request IS NOT NULL
    AND status BETWEEN 100 AND 599 AND response_time BETWEEN 0 AND 60
