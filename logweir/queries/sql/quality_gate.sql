WITH printed AS (
    SELECT
        *,
        -- The shortest digits, which DuckDB writes with an exponent when very large or small.
        string_split(abs(response_time)::VARCHAR, 'e') AS notation,
        replace(notation[1], '.', '') AS digits,
        notation[2]::INTEGER AS exponent,
        if(response_time < 0, '-', '') || CASE
            WHEN isnan(response_time) THEN 'NaN'
            WHEN exponent > 0 THEN rpad(digits, exponent + 1, '0')
            WHEN exponent < 0 THEN '0.' || repeat('0', -exponent - 1) || digits
            ELSE regexp_replace(notation[1], '\.0$', '')
        END AS time_text
    FROM requests
),
checked AS (
    SELECT
        *,
        if(ip_ok, [], ['Invalid IP'])
            || if(path_ok, [], ['Invalid path'])
            || if(status_ok, [], ['Invalid status: ' || coalesce(status::VARCHAR, 'null')])
            || if(time_ok, [], ['Invalid response time: ' || coalesce(time_text, 'null')])
            AS errors
    FROM printed
)
SELECT entry_id, if(errors = [], 'valid', 'quarantine') AS destination, errors, masked_addr
FROM checked
