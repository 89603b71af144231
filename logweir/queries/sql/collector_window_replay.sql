WITH assigned AS (
    SELECT *, max(own_window) OVER (PARTITION BY collector ORDER BY arrival) AS window_start
    FROM requests
    WHERE ts IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY collector, window_start, strict_path) AS path_count
    FROM assigned
)
SELECT
    collector,
    window_start,
    count(*) AS total_requests,
    count(*) FILTER (own_window < window_start) AS late_requests,
    avg(counted_time) AS avg_response_time,
    count(DISTINCT coalesce(remote_addr, '')) AS unique_ips,
    first(strict_path ORDER BY path_count DESC, strict_path) AS top_path
FROM counted
GROUP BY collector, window_start
