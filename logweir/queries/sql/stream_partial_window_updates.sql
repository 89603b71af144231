WITH in_time AS (
    SELECT *, own_window + INTERVAL 65 SECOND AS deadline FROM requests WHERE received_at < deadline
),
ticks AS (
    SELECT
        own_window, time_bucket(INTERVAL 1 SECOND, received_at) + INTERVAL 1 SECOND AS published_at
    FROM in_time
    WHERE published_at < deadline
    UNION
    SELECT own_window, deadline
    FROM in_time
    WHERE deadline <= (SELECT max(received_at) FROM access_log)
),
so_far AS (
    SELECT *, count(*) OVER (PARTITION BY own_window, published_at, strict_path) AS path_count
    FROM ticks
    JOIN in_time USING (own_window)
    WHERE received_at < published_at
)
SELECT
    published_at,
    published_at < deadline AS is_open,
    own_window AS window_start,
    own_window + INTERVAL 5 SECOND AS window_end,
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
FROM so_far
GROUP BY own_window, deadline, published_at
