SELECT
    remote_addr,
    count(*) AS request_count,
    ip_ok AS shape_ok,
    ip_ok AND list_bool_and([
        coalesce(try_cast(piece AS INTEGER) <= 255, false)
        FOR piece IN string_split(remote_addr, '.')
    ]) AS octets_ok
FROM requests
GROUP BY remote_addr, ip_ok
