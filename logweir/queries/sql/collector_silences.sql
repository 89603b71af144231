WITH instants AS (
    SELECT
        *,
        count(*) OVER (ORDER BY received_at) AS rows_up_to,
        rank() OVER (ORDER BY received_at) - 1 AS rows_before
    FROM access_log
)
SELECT
    collector,
    lag(received_at) OVER by_time AS silent_from,
    received_at AS silent_until,
    count(*) AS backlog_rows,
    rows_before - lag(rows_up_to) OVER by_time AS rows_elsewhere
FROM instants
GROUP BY collector, received_at, rows_up_to, rows_before
WINDOW by_time AS (PARTITION BY collector ORDER BY received_at)
QUALIFY silent_until > silent_from + INTERVAL 300 SECOND
