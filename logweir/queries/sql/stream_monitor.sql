WITH members AS (
    SELECT
        time_bucket(INTERVAL 10 SECOND, sent_at) - to_seconds(unnest(range(0, 300, 10)))
            AS window_start,
        coalesce(status, 0) AS code,
        coalesce(response_time, 0) AS time,
        coalesce(regexp_extract_all(request, '[^\pZ\t-\r\x1c-\x1f\x85]+')[2], '/') AS path
    FROM topic_entries
),
counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY window_start, code) AS code_count,
        count(*) OVER (PARTITION BY window_start, path) AS path_count
    FROM members
)
SELECT
    window_start,
    window_start + INTERVAL 300 SECOND AS window_end,
    count(*) AS total_requests,
    list_sort(list(DISTINCT {'status': code, 'count': code_count})) AS status_distribution,
    first(path ORDER BY path_count DESC, path) AS top_path,
    max(path_count) AS top_path_count,
    avg(time) AS avg_response_time,
    list(time ORDER BY time)[95 * count(*) // 100 + 1] AS p95_response_time
FROM counted
GROUP BY window_start
