WITH paused AS (
    SELECT *, ts > lag(ts) OVER by_time + INTERVAL 30 MINUTE AS after_pause
    FROM requests
    WHERE remote_addr IS NOT NULL AND ts IS NOT NULL
    WINDOW by_time AS (PARTITION BY remote_addr ORDER BY ts, entry_id)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER so_far AS visit
    FROM paused
    WINDOW so_far AS (PARTITION BY remote_addr ORDER BY ts, entry_id)
)
SELECT
    remote_addr,
    min(ts) AS session_start,
    max(ts) AS session_end,
    count(*) AS request_count,
    count(*) FILTER (status BETWEEN 400 AND 599) AS error_count,
    count(DISTINCT lenient_path) AS unique_paths,
    first(lenient_path ORDER BY ts, entry_id) AS first_path,
    last(lenient_path ORDER BY ts, entry_id) AS last_path
FROM numbered
GROUP BY remote_addr, visit
