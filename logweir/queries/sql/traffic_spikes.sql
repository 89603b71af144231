WITH senders AS (
    SELECT minute_start, remote_addr, count(*) AS n
    FROM requests
    WHERE ts IS NOT NULL
    GROUP BY minute_start, remote_addr
),
minutes AS (
    SELECT
        minute_start,
        sum(n)::BIGINT AS request_count,
        coalesce(sum(sum(n)) OVER hour_before, 0) AS earlier,
        first(remote_addr ORDER BY n DESC, remote_addr) FILTER (remote_addr IS NOT NULL)
            AS top_addr,
        coalesce(max(n) FILTER (remote_addr IS NOT NULL), 0) AS top_addr_count
    FROM senders
    GROUP BY minute_start
    WINDOW hour_before AS (
        ORDER BY minute_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
)
SELECT minute_start, request_count, earlier / 60 AS baseline, top_addr, top_addr_count
FROM minutes
WHERE minute_start >= (SELECT min(minute_start) FROM senders) + INTERVAL 60 MINUTE
    AND request_count >= 20
    AND 60 * request_count > 3 * earlier
