SELECT
    status,
    avg(response_time) AS avg_rt,
    min(response_time) AS min_rt,
    max(response_time) AS max_rt,
    count(*) AS count
FROM clean_requests
GROUP BY status
ORDER BY status
