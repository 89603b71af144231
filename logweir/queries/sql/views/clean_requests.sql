-- The first copy of each complete and plausible record.
SELECT *
FROM requests
WHERE remote_addr IS NOT NULL AND request IS NOT NULL AND user_agent IS NOT NULL
    AND ts IS NOT NULL AND status_ok AND time_ok
QUALIFY entry_id = min(entry_id) OVER (
    PARTITION BY remote_addr, request, status, response_time, user_agent, ts
)
