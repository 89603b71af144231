SELECT
    window_start,
    window_end,
    count(*) AS report_count,
    sum(coalesce(COLUMNS('total_requests|status_'), 0))::BIGINT,
    sum(avg_response_time * weight) / sum(weight) AS avg_response_time,
    max(max_response_time) FILTER (isfinite(max_response_time)) AS max_response_time,
    min(min_response_time) FILTER (isfinite(min_response_time)) AS min_response_time,
    first(top_path ORDER BY total_requests DESC, report_id) AS leading_path
FROM distinct_reports
GROUP BY window_start, window_end
