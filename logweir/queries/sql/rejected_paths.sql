SELECT
    strict_path AS path,
    count(*) AS request_count,
    count(DISTINCT remote_addr) AS unique_ips,
    regexp_matches(strict_path, '^/[a-zA-Z0-9/._-]*\?') AS valid_without_query
FROM requests
WHERE request IS NOT NULL AND NOT path_ok
GROUP BY strict_path
