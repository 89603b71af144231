SELECT
    time_bucket(INTERVAL 1 HOUR, window_start) AS hour_start,
    count(*) AS report_count,
    count(DISTINCT collector) AS collector_count,
    sum(coalesce(COLUMNS('total_requests|status_'), 0))::BIGINT,
    sum(avg_response_time * weight) / sum(weight) AS avg_response_time,
    max(max_response_time) FILTER (isfinite(max_response_time)) AS max_response_time,
    min(min_response_time) FILTER (isfinite(min_response_time)) AS min_response_time,
    max(coalesce(unique_ips, 0)) AS unique_ips_low,
    sum(coalesce(unique_ips, 0))::BIGINT AS unique_ips_high
FROM distinct_reports
GROUP BY hour_start
