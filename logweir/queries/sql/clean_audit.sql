WITH records AS (
    SELECT
        count(*) AS copies,
        remote_addr IS NULL OR request IS NULL OR status IS NULL
            OR response_time IS NULL OR user_agent IS NULL OR ts IS NULL AS has_null,
        status BETWEEN 100 AND 599 AS status_ok,
        response_time BETWEEN 0 AND 60 AS time_ok
    FROM access_log
    GROUP BY remote_addr, request, status, response_time, user_agent, ts
)
SELECT
    coalesce(sum(copies), 0)::BIGINT AS rows_before,
    coalesce(sum(copies - 1), 0)::BIGINT AS duplicates,
    count(*) FILTER (has_null) AS null_rows,
    count(*) FILTER (NOT has_null AND NOT status_ok) AS bad_status,
    count(*) FILTER (NOT has_null AND status_ok AND NOT time_ok) AS bad_time,
    count(*) FILTER (NOT has_null AND status_ok AND time_ok) AS rows_final
FROM records
