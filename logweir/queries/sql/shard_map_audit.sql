WITH paths AS (
    SELECT strict_path AS path, 1 AS n FROM requests
    UNION ALL SELECT unnest(paths), 0 FROM path_shards
),
listed AS (
    SELECT
        path,
        sum(n)::BIGINT AS request_count,
        list_sort(ARRAY(SELECT shard_id FROM path_shards WHERE list_contains(paths, path)))
            AS shard_ids
    FROM paths
    WHERE path IS NOT NULL
    GROUP BY path
)
SELECT
    *,
    CASE
        WHEN len(shard_ids) = 0 THEN 'unlisted'
        WHEN len(shard_ids) > 1 THEN 'contested'
        WHEN request_count = 0 THEN 'unused'
        ELSE 'ok'
    END AS finding
FROM listed
