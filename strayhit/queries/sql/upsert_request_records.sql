SELECT request_id, exported_at, ip, datetime, local_time, request, status FROM current_exports
