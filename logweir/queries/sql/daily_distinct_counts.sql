WITH dated AS (
    SELECT
        *,
        log_date = min(log_date) OVER (PARTITION BY remote_addr) AS is_new_ip,
        log_date = min(log_date) OVER (PARTITION BY lenient_path) AS is_new_path
    FROM requests
    WHERE ts IS NOT NULL
)
SELECT
    log_date,
    count(DISTINCT remote_addr) AS unique_ips,
    count(DISTINCT lenient_path) AS unique_paths,
    count(DISTINCT remote_addr) FILTER (is_new_ip) AS new_ips,
    count(DISTINCT lenient_path) FILTER (is_new_path) AS new_paths,
    (sum(new_ips) OVER (ORDER BY log_date))::BIGINT AS total_ips,
    (sum(new_paths) OVER (ORDER BY log_date))::BIGINT AS total_paths
FROM dated
GROUP BY log_date
