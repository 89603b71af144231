SELECT lenient_path AS path, count(*) AS request_count
FROM requests
GROUP BY path
ORDER BY request_count DESC, min(arrival)
LIMIT 10
