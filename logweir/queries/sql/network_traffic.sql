SELECT
    masked_addr AS network,
    count(*) AS request_count,
    count(DISTINCT remote_addr) AS unique_ips,
    count(*) FILTER (status_group = '4xx') AS client_errors,
    count(*) FILTER (status_group = '5xx') AS server_errors,
    avg(response_time) FILTER (time_ok) AS avg_response_time
FROM requests
GROUP BY network
