WITH stored AS (
    SELECT DISTINCT ON (remote_addr, request, status, response_time, user_agent, ts) *
    FROM requests
    WHERE ip_ok AND path_ok AND status_ok AND time_ok
)
SELECT
    log_date,
    status,
    count(*) AS request_count,
    avg(response_time) AS avg_rt,
    count(DISTINCT remote_addr) AS unique_ips,
    count(DISTINCT strict_path) AS unique_paths
FROM stored
GROUP BY log_date, status
