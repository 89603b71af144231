WITH counts AS (
    SELECT minute_start, coalesce(status, 0) AS code, count(*) AS n, min(arrival) AS since
    FROM requests
    WHERE ts IS NOT NULL
    GROUP BY minute_start, code
)
SELECT
    minute_start,
    sum(n)::BIGINT AS total_requests,
    list({'status': code, 'count': n} ORDER BY code) AS status_distribution,
    first(code ORDER BY n DESC, since) AS top_status,
    max(n) AS top_status_count
FROM counts
GROUP BY minute_start
