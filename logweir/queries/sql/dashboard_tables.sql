WITH latest AS (SELECT * FROM request_rates ORDER BY arrival DESC LIMIT 100),
statuses AS (
    SELECT coalesce(status, 0) AS code, count(*) AS n
    FROM requests GROUP BY code ORDER BY n DESC, min(arrival) LIMIT 1
),
paths AS (
    SELECT lenient_path AS path, count(*) AS n, min(arrival) AS since
    FROM requests GROUP BY path
)
SELECT
    count(*) AS total_requests,
    (SELECT arg_max(rate, arrival) FROM latest) AS requests_last_minute,
    (SELECT sum(rate)::BIGINT FROM latest) AS rate_sum,
    (SELECT code FROM statuses) AS top_status,
    (SELECT n FROM statuses) AS top_status_count,
    (SELECT count(*) FROM paths) AS unique_paths,
    (SELECT list({'path': path, 'count': n} ORDER BY n DESC, since)[:10] FROM paths) AS top_paths
FROM access_log
HAVING count(*) > 0
