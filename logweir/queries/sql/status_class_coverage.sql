SELECT
    status,
    status_group AS range_class,
    if(status IN (200, 201, 204, 301, 302, 304, 400, 403, 404, 500, 502, 503), status_group, NULL)
        AS listed_class,
    count(*) AS request_count,
    if(status_group IS NULL, NULL, count(*) / sum(count(*)) OVER (PARTITION BY status_group))
        AS class_share
FROM requests
GROUP BY status, status_group
