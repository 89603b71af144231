-- The access log with both paths, the masked address, the rule checks and its time periods.
SELECT
    *,
    if(len(string_split(request, ' ')) > 2, string_split(request, ' ')[2], '/unknown')
        AS strict_path,
    coalesce(regexp_extract_all(request, '[^\pZ\t-\r\x1c-\x1f\x85]+')[2], '/') AS lenient_path,
    if(
        len(string_split(remote_addr, '.')) = 4,
        split_part(remote_addr, '.', 1) || '.' || split_part(remote_addr, '.', 2) || '.0.0',
        '0.0.0.0'
    ) AS masked_addr,
    coalesce(regexp_full_match(remote_addr, '\p{Nd}{1,3}(\.\p{Nd}{1,3}){3}'), false) AS ip_ok,
    request IS NOT NULL AND regexp_full_match(strict_path, '/[a-zA-Z0-9/._-]*') AS path_ok,
    coalesce(status BETWEEN 100 AND 599, false) AS status_ok,
    coalesce(response_time BETWEEN 0 AND 60, false) AS time_ok,
    if(status BETWEEN 200 AND 599, status // 100 || 'xx', NULL) AS status_group,
    if(isfinite(response_time), response_time, 0) AS counted_time,
    time_bucket(INTERVAL 5 SECOND, ts) AS own_window,
    time_bucket(INTERVAL 1 MINUTE, ts) AS minute_start,
    time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
    (ts AT TIME ZONE 'UTC')::DATE AS log_date,
    row_number() OVER (ORDER BY received_at, entry_id) AS arrival
FROM access_log
