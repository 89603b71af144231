SELECT
    lenient_path AS path,
    count(*) AS request_count,
    avg(response_time) AS avg_rt,
    median(response_time) AS median_rt,
    list(response_time ORDER BY response_time)[95 * count(*) // 100 + 1] AS p95_rt,
    max(response_time) AS max_rt
FROM requests
WHERE time_ok
GROUP BY path
