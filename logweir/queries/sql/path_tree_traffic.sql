SELECT
    '/' || array_to_string(segments[:depth], '/') AS prefix,
    depth::INTEGER AS depth,
    count(*) AS request_count,
    count(DISTINCT remote_addr) AS unique_ips,
    count(*) FILTER (status_group = '5xx') AS server_errors
FROM (
    SELECT *, regexp_extract_all(split_part(lenient_path, '?', 1), '[^/]+') AS segments
    FROM requests
)
JOIN range(4) AS levels (depth) ON depth <= len(segments)
GROUP BY ALL
