WITH kept AS (
    SELECT DISTINCT remote_addr, request, status, response_time, user_agent, ts
    FROM ingested_records
    WHERE regexp_full_match(remote_addr, '\d{1,3}(\.\d{1,3}){3}')
        AND list_max(try_cast(string_split(remote_addr, '.') AS INTEGER[])) < 256
        AND status BETWEEN 100 AND 599
        AND response_time BETWEEN 0 AND 60
        AND (
            len(string_split(request, ' ')) < 3
            OR regexp_full_match(string_split(request, ' ')[2], '/[a-zA-Z0-9/._-]*')
        )
)
SELECT 'status' AS panel, status::VARCHAR AS label, count(*) AS request_count
FROM kept
GROUP BY ALL
UNION ALL
SELECT 'path', coalesce(regexp_extract_all(request, '[^\pZ\t-\r\x1c-\x1f\x85]+')[2], '/'), count(*)
FROM kept
GROUP BY ALL
