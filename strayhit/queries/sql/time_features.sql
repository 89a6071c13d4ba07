SELECT line_id, ip, hour, day_of_week, status FROM entries
