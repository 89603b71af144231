SELECT
    log_date,
    count(*) AS row_count,
    count(DISTINCT remote_addr) AS unique_ips,
    sum(response_time) AS total_response_time,
    min(ts) AS first_ts,
    max(ts) AS last_ts
FROM clean_requests
GROUP BY log_date
