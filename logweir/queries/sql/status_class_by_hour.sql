SELECT
    hour_start,
    status_group,
    count(*) AS request_count,
    avg(response_time) AS avg_response_time,
    median(response_time) AS median_rt,
    count(DISTINCT remote_addr) AS unique_ips
FROM clean_requests
GROUP BY hour_start, status_group
