SELECT
    if(status >= 200, status // 100 || 'xx', NULL) AS status_group,
    count(*) AS request_count,
    avg(response_time) AS avg_response_time,
    median(response_time) AS median_rt,
    count(DISTINCT remote_addr) AS unique_ips
FROM (SELECT DISTINCT remote_addr, request, status, response_time, user_agent, ts FROM file_records)
WHERE remote_addr IS NOT NULL AND request IS NOT NULL
    AND status BETWEEN 100 AND 599 AND response_time BETWEEN 0 AND 60
GROUP BY status_group
ORDER BY status_group NULLS LAST
