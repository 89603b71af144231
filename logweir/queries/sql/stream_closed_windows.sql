WITH in_time AS (
    SELECT *, count(*) OVER (PARTITION BY own_window, strict_path) AS path_count
    FROM requests
    WHERE received_at < own_window + INTERVAL 65 SECOND
)
SELECT
    own_window AS window_start,
    count(*) AS total_requests,
    count(DISTINCT coalesce(remote_addr, '')) AS unique_ips,
    first(strict_path ORDER BY path_count DESC, strict_path) AS top_path
FROM in_time
WHERE own_window + INTERVAL 65 SECOND <= (SELECT max(received_at) FROM access_log)
GROUP BY own_window
