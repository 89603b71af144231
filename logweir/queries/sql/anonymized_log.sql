SELECT entry_id, masked_addr, request, status, response_time, user_agent, ts FROM requests
