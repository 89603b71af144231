SELECT request, strict_path, lenient_path, count(*) AS request_count
FROM requests
WHERE strict_path != lenient_path
GROUP BY ALL
