SELECT
    lenient_path AS path,
    count(*) AS request_count,
    count(*) FILTER (status_group = '2xx') AS count_2xx,
    count(*) FILTER (status_group = '3xx') AS count_3xx,
    count(*) FILTER (status_group = '4xx') AS count_4xx,
    count(*) FILTER (status_group = '5xx') AS count_5xx,
    (count_4xx + count_5xx) / request_count AS error_share,
    max(ts) FILTER (status >= 400) AS last_error_at
FROM requests
WHERE status_ok
GROUP BY path
