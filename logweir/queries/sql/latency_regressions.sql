WITH days AS (
    SELECT
        lenient_path AS path,
        log_date,
        count(*) AS request_count,
        list(response_time ORDER BY response_time)[95 * count(*) // 100 + 1] AS p95_rt
    FROM requests
    WHERE ts IS NOT NULL AND time_ok
    GROUP BY path, log_date
    HAVING count(*) >= 20
)
SELECT
    today.*,
    yesterday.p95_rt AS previous_p95_rt,
    today.p95_rt / nullif(yesterday.p95_rt, 0) AS p95_ratio
FROM days AS today
JOIN days AS yesterday ON today.path = yesterday.path AND today.log_date = yesterday.log_date + 1
