SELECT message_id, ip, hour, day_of_week, status, status NOT IN (SELECT status FROM entries) AS new_status
FROM live_entries ANTI JOIN entries USING (hour, day_of_week, status)
