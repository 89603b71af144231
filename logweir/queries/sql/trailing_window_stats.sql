WITH frames AS (
    SELECT
        *,
        arrival - min(arrival) OVER (ORDER BY epoch_us(received_at) RANGE 300000000 PRECEDING)
            AS earlier
    FROM requests
),
contents AS (
    SELECT
        entry_id,
        map_entries(list_histogram(list(coalesce(status, 0)) OVER frame)) AS statuses,
        map_entries(list_histogram(list(lenient_path) OVER frame)) AS paths,
        list_min([{'fewer': -item.value::BIGINT, 'path': item.key} FOR item IN paths]) AS top,
        list_sort(list(counted_time) OVER frame) AS times
    FROM frames
    WINDOW frame AS (ORDER BY arrival ROWS earlier PRECEDING)
)
SELECT
    entry_id,
    len(times) AS total_requests,
    list_sort([{'status': item.key, 'count': item.value::BIGINT} FOR item IN statuses])
        AS status_distribution,
    top.path AS top_path,
    -top.fewer AS top_path_count,
    list_avg(times) AS avg_response_time,
    times[95 * len(times) // 100 + 1] AS p95_response_time
FROM contents
