-- The collector's statistics for windows of five seconds, a minute, an hour, a day and a week.
WITH counted AS (
    SELECT
        *,
        time_bucket(to_seconds(window_seconds), ts) AS window_start,
        count(*) OVER (PARTITION BY window_seconds, window_start, strict_path) AS path_count
    FROM (SELECT *, unnest([5, 60, 3600, 86400, 604800]) AS window_seconds FROM requests)
    WHERE ts IS NOT NULL
)
SELECT
    window_seconds,
    window_start,
    window_start + to_seconds(window_seconds) AS window_end,
    count(*) AS total_requests,
    avg(counted_time) AS avg_response_time,
    max(counted_time) AS max_response_time,
    min(counted_time) AS min_response_time,
    count(*) FILTER (status IN (200, 201, 204)) AS status_2xx,
    count(*) FILTER (status IN (301, 302, 304)) AS status_3xx,
    count(*) FILTER (status IN (400, 403, 404)) AS status_4xx,
    count(*) FILTER (status IN (500, 502, 503)) AS status_5xx,
    count(DISTINCT coalesce(remote_addr, '')) AS unique_ips,
    first(strict_path ORDER BY path_count DESC, strict_path) AS top_path
FROM counted
GROUP BY window_seconds, window_start
