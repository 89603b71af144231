SELECT
    time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
    shard_id,
    worker_id,
    count(*) AS request_count,
    count(*) FILTER (status_group = '5xx') AS server_errors
FROM sharded_requests
LEFT JOIN path_shards USING (shard_id)
WHERE ts IS NOT NULL
GROUP BY ALL
HAVING request_count >= 10 AND 10 * server_errors >= request_count
