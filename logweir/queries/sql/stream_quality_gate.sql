WITH checked AS (
    SELECT
        time_bucket(INTERVAL 1 MINUTE, sent_at) AS minute_start,
        string_split(request, ' ') AS pieces,
        regexp_full_match(remote_addr, '\p{Nd}{1,3}(\.\p{Nd}{1,3}){3}') AS ip_ok,
        len(pieces) < 3 OR regexp_full_match(pieces[2], '/[a-zA-Z0-9/._-]*') AS path_ok,
        status BETWEEN 100 AND 599 AS status_ok,
        response_time BETWEEN 0 AND 60 AS time_ok
    FROM topic_entries
)
SELECT
    minute_start,
    count(*) AS entry_count,
    count(*) FILTER (ip_ok AND path_ok AND status_ok AND time_ok) AS valid_count,
    count(*) FILTER (ip_ok IS NOT TRUE) AS ip_errors,
    count(*) FILTER (path_ok IS NOT TRUE) AS path_errors,
    count(*) FILTER (status_ok IS NOT TRUE) AS status_errors,
    count(*) FILTER (time_ok IS NOT TRUE) AS time_errors
FROM checked
GROUP BY minute_start
