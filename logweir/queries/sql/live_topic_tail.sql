WITH delivered AS (
    SELECT
        *,
        epoch_us(sent_at) AS micros,
        min(epoch_us(sent_at)) OVER () AS earliest,
        max(epoch_us(sent_at)) OVER () AS latest,
        (micros - earliest) // ((latest - earliest) // 7 + 1) AS delivery
    FROM topic_messages
),
backlog AS (
    SELECT topic, partition_no, max(msg_offset) AS last_present
    FROM delivered
    WHERE delivery = 0
    GROUP BY ALL
),
followed AS (
    SELECT DISTINCT topic, partition_no, msg_offset, delivery
    FROM delivered
    LEFT JOIN backlog USING (topic, partition_no)
    WHERE last_present IS NULL OR msg_offset > last_present
),
seen AS (
    SELECT
        delivery,
        sent_at,
        coalesce(status, 0) AS code,
        coalesce(response_time, 0) AS time,
        coalesce(regexp_extract_all(request, '[^\pZ\t-\r\x1c-\x1f\x85]+')[2], '/') AS path
    FROM topic_entries
    JOIN followed USING (topic, partition_no, msg_offset)
),
recent AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY reported_at, code) AS code_count,
        count(*) OVER (PARTITION BY reported_at, path) AS path_count
    FROM (SELECT max(sent_at) AS reported_at FROM seen GROUP BY delivery)
    JOIN seen ON sent_at BETWEEN reported_at - INTERVAL 300 SECOND AND reported_at
)
SELECT
    reported_at,
    count(*) AS total_requests,
    list_sort(list(DISTINCT {'status': code, 'count': code_count})) AS status_distribution,
    first(path ORDER BY path_count DESC, path) AS top_path,
    max(path_count) AS top_path_count,
    avg(time) AS avg_response_time,
    list(time ORDER BY time)[95 * count(*) // 100 + 1] AS p95_response_time
FROM recent
GROUP BY reported_at
