WITH marked AS (
    SELECT *, arrival > min(arrival) OVER same_record AS is_repeat
    FROM requests
    WINDOW same_record AS (PARTITION BY remote_addr, request, status, response_time, user_agent, ts)
)
SELECT
    collector,
    time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start,
    count(*) AS row_count,
    count(*) FILTER (ts IS NULL) AS untimed_rows,
    count(*) FILTER (is_repeat) AS repeated_rows,
    count(*) FILTER (NOT (ip_ok AND path_ok AND status_ok AND time_ok)) AS invalid_rows
FROM marked
GROUP BY ALL
