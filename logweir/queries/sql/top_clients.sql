SELECT
    (row_number() OVER (ORDER BY count(*) DESC, remote_addr))::INTEGER AS client_rank,
    remote_addr,
    count(*) AS request_count,
    count(*) / sum(count(*)) OVER () AS traffic_share,
    count(DISTINCT lenient_path) AS unique_paths,
    count(*) FILTER (status_group = '4xx') AS client_errors,
    count(*) FILTER (status_group = '5xx') AS server_errors
FROM requests
WHERE remote_addr IS NOT NULL
GROUP BY remote_addr
QUALIFY client_rank <= 100
