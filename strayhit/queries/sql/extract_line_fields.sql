SELECT line_id, ip, time_text AS datetime, request, status_text AS status
FROM access_lines JOIN line_fields USING (line)
