SELECT
    regexp_extract(user_agent, '^[^/ ]*') AS product,
    count(*) AS request_count,
    count(DISTINCT user_agent) AS agent_count,
    count(DISTINCT remote_addr) AS unique_ips,
    count(*) FILTER (status BETWEEN 400 AND 599) / count(*) AS error_share
FROM access_log
GROUP BY product
