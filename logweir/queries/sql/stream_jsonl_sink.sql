SELECT
    remote_addr,
    request,
    status,
    if(isfinite(response_time), response_time, NULL) AS response_time,
    user_agent,
    ts
FROM access_log
