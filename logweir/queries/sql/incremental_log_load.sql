SELECT
    remote_addr, request, status, response_time, user_agent, ts,
    count(*) AS copies,
    min(file_name) AS first_file
FROM file_records
WHERE remote_addr IS NOT NULL AND request IS NOT NULL
    AND status BETWEEN 100 AND 599 AND response_time BETWEEN 0 AND 60
GROUP BY ALL
