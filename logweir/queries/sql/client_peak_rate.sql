WITH rates AS (
    SELECT
        remote_addr,
        ts,
        count(*) OVER (
            PARTITION BY remote_addr ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING
        ) AS rate
    FROM access_log
    WHERE remote_addr IS NOT NULL AND ts IS NOT NULL
)
SELECT
    remote_addr,
    count(*) AS request_count,
    max(rate) AS peak_rate,
    first(ts ORDER BY rate DESC, ts) AS peak_at
FROM rates
GROUP BY remote_addr
