SELECT request_id, exported_at, datetime, local_time, offset_minutes, status
FROM exports LEFT JOIN valid_times USING (time_text) LEFT JOIN valid_statuses USING (status_text)
