SELECT
    hour_start,
    shard_id,
    count(*) AS request_count,
    count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS load_share,
    count(DISTINCT remote_addr) AS unique_ips,
    count(*) FILTER (status_group = '5xx') AS server_errors,
    avg(response_time) FILTER (time_ok) AS avg_response_time
FROM sharded_requests
WHERE ts IS NOT NULL
GROUP BY hour_start, shard_id
