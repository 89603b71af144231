SELECT
    hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY response_time DESC, entry_id))::INTEGER
        AS slow_rank,
    entry_id,
    lenient_path AS path,
    response_time,
    median(response_time) OVER (PARTITION BY lenient_path) AS path_median_rt
FROM requests
WHERE ts IS NOT NULL AND time_ok
QUALIFY slow_rank <= 10
