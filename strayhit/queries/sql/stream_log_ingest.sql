SELECT message_id, received_at, server_id, ip, datetime, request, status, hour, day_of_week
FROM live_entries
