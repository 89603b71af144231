WITH arrivals AS (
    SELECT
        collector,
        time_bucket(INTERVAL 1 SECOND, received_at) AS second_start,
        count(*) OVER (PARTITION BY collector, second_start) AS per_second
    FROM access_log
)
SELECT
    collector,
    time_bucket(INTERVAL 1 HOUR, second_start) AS hour_start,
    count(*) AS row_count,
    count(*) / 3600 AS mean_per_second,
    max(per_second) AS peak_per_second,
    first(second_start ORDER BY per_second DESC, second_start) AS peak_at
FROM arrivals
GROUP BY collector, hour_start
