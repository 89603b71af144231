WITH attempts AS (
    SELECT *, row_number() OVER same_value AS attempt, min(sent_at) OVER same_value AS first_sent
    FROM (SELECT DISTINCT * FROM topic_messages WHERE msg_value IS NOT NULL)
    WINDOW same_value AS (PARTITION BY topic, msg_value ORDER BY sent_at)
)
SELECT
    topic,
    time_bucket(INTERVAL 1 HOUR, first_sent) AS hour_start,
    count(*) FILTER (attempt = 1) AS distinct_values,
    count(*) FILTER (attempt = 2) AS retried_values,
    count(*) FILTER (attempt > 1) AS surplus_messages,
    max(epoch_us(sent_at) - epoch_us(first_sent)) / 1e6 AS longest_delay_seconds
FROM attempts
GROUP BY topic, hour_start
