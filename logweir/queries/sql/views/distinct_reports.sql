-- Each window report once, with the weight of its mean where that is usable.
SELECT DISTINCT
    *,
    if(isfinite(avg_response_time) AND total_requests > 0, total_requests, NULL) AS weight
FROM window_reports
