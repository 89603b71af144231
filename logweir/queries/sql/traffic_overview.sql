WITH counted AS (
    SELECT
        *,
        coalesce(status, 0) AS code,
        count(*) OVER (PARTITION BY code) AS code_count,
        count(*) OVER (PARTITION BY lenient_path) AS path_count
    FROM requests
)
SELECT
    count(*) AS total_requests,
    coalesce(list_sort(list(DISTINCT {'status': code, 'count': code_count})), [])
        AS status_distribution,
    coalesce(first(lenient_path ORDER BY path_count DESC, lenient_path), '/') AS top_path,
    coalesce(max(path_count), 0) AS top_path_count,
    coalesce(avg(counted_time), 0) AS avg_response_time,
    coalesce(list(counted_time ORDER BY counted_time)[95 * count(*) // 100 + 1], 0)
        AS p95_response_time,
    coalesce(first(code ORDER BY code_count DESC, code), 0) AS top_status,
    coalesce(max(code_count), 0) AS top_status_count,
    count(DISTINCT lenient_path) AS unique_paths
FROM counted
