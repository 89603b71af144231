SELECT
    hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, min(arrival)))::INTEGER
        AS path_rank,
    lenient_path AS path,
    count(*) AS request_count,
    count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS traffic_share
FROM requests
WHERE ts IS NOT NULL
GROUP BY hour_start, lenient_path
QUALIFY path_rank <= 10
