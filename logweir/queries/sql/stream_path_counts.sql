SELECT
    lenient_path AS path,
    count(*) AS request_count,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM requests
GROUP BY path
