SELECT shard_id, worker_id, count(entry_id) AS line_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM sharded_requests
FULL JOIN path_shards USING (shard_id)
GROUP BY ALL
