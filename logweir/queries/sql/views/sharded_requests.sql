-- Each request with the smallest shard that lists its path, or null.
SELECT
    *,
    (SELECT min(shard_id) FROM path_shards WHERE list_contains(paths, strict_path)) AS shard_id
FROM requests
