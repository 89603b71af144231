WITH checked AS (
    SELECT
        *,
        coalesce(
            isfinite(avg_response_time) AND isfinite(max_response_time)
                AND isfinite(min_response_time),
            false
        ) AS has_times,
        [status_2xx, status_3xx, status_4xx, status_5xx] AS classes,
        has_times AND list_count(classes) = 4 AND unique_ips IS NOT NULL AND top_path IS NOT NULL
            AS is_complete,
        avg_response_time BETWEEN min_response_time AND max_response_time AS is_ordered
    FROM distinct_reports
)
SELECT
    report_id,
    collector,
    if(is_complete, [], ['missing_value'])
        || if(window_end <= window_start OR total_requests < 1, ['empty_window'], [])
        || if(coalesce(list_sum(classes), 0) > total_requests, ['class_sum'], [])
        || if(has_times AND NOT is_ordered, ['time_order'], [])
        || if(unique_ips < 1 OR unique_ips > total_requests, ['client_count'], [])
        AS problems
FROM checked
WHERE problems != []
