SELECT line_id, remote_addr, request, status, response_time, user_agent, ts FROM file_records
