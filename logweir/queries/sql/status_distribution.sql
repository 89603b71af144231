SELECT coalesce(status, 0) AS status, count(*) AS request_count
FROM access_log
GROUP BY ALL
ORDER BY request_count DESC, status
