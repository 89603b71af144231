SELECT
    unnest(['Invalid IP', 'Invalid path', 'Invalid status', 'Invalid response time']) AS error_kind,
    unnest(failed) AS failed_rows,
    unnest(sole) AS sole_failures,
    unnest(failed) / nullif(total, 0) AS failed_share
FROM (
    SELECT
        count(*) AS total,
        [
            count(*) FILTER (NOT ip_ok),
            count(*) FILTER (NOT path_ok),
            count(*) FILTER (NOT status_ok),
            count(*) FILTER (NOT time_ok)
        ] AS failed,
        [
            count(*) FILTER (NOT ip_ok AND path_ok AND status_ok AND time_ok),
            count(*) FILTER (ip_ok AND NOT path_ok AND status_ok AND time_ok),
            count(*) FILTER (ip_ok AND path_ok AND NOT status_ok AND time_ok),
            count(*) FILTER (ip_ok AND path_ok AND status_ok AND NOT time_ok)
        ] AS sole
    FROM requests
)
