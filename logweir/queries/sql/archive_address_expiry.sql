SELECT
    entry_id,
    received_at,
    received_at < max(received_at) OVER () - INTERVAL 48 HOUR AS expired,
    if(expired, masked_addr, remote_addr) AS stored_addr
FROM requests
