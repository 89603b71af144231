SELECT
    unnest(['remote_addr', 'request', 'status', 'response_time', 'user_agent', 'ts'])
        AS column_name,
    unnest(['string', 'string', 'int', 'double', 'string', 'timestamp']) AS data_type,
    count(*) AS row_count,
    count(*) - unnest([
        count(remote_addr), count(request), count(status),
        count(response_time), count(user_agent), count(ts)
    ]) AS null_count
FROM file_records
