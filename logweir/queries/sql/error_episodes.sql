WITH bad_minutes AS (
    SELECT
        minute_start,
        minute_start - to_minutes(row_number() OVER (ORDER BY minute_start)) AS episode
    FROM requests
    WHERE ts IS NOT NULL
    GROUP BY minute_start
    HAVING count(*) >= 10 AND 10 * count(*) FILTER (status_group = '5xx') >= count(*)
),
affected AS (
    SELECT
        *,
        count(*) FILTER (status_group = '5xx') OVER (PARTITION BY episode, lenient_path)
            AS path_errors
    FROM requests
    JOIN bad_minutes USING (minute_start)
)
SELECT
    min(minute_start) AS episode_start,
    max(minute_start) + INTERVAL 1 MINUTE AS episode_end,
    count(*) AS request_count,
    count(*) FILTER (status_group = '5xx') AS error_count,
    count(DISTINCT remote_addr) FILTER (status_group = '5xx') AS affected_ips,
    first(lenient_path ORDER BY path_errors DESC, lenient_path) AS top_error_path
FROM affected
GROUP BY episode
