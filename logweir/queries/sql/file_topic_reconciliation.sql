WITH filed AS (SELECT remote_addr, request, status, response_time, user_agent, ts FROM file_records),
sent AS (SELECT remote_addr, request, status, response_time, user_agent, ts FROM topic_entries),
placed AS (
    SELECT ts, 'both' AS place FROM (FROM filed INTERSECT FROM sent)
    UNION ALL SELECT ts, 'file' FROM (FROM filed EXCEPT FROM sent)
    UNION ALL SELECT ts, 'topic' FROM (FROM sent EXCEPT FROM filed)
)
SELECT
    time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
    count(*) FILTER (place = 'both') AS in_both,
    count(*) FILTER (place = 'file') AS file_only,
    count(*) FILTER (place = 'topic') AS topic_only
FROM placed
GROUP BY hour_start
