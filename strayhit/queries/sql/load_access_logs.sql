SELECT line_id, server_id, replace(coalesce(outcome, 'unmatched'), 'entry', 'loaded') AS outcome,
       ip, datetime, local_time, log_date, request, status,
       CASE WHEN status IS NULL THEN line END AS raw_line
FROM access_lines LEFT JOIN line_outcomes USING (line) LEFT JOIN valid_lines USING (line)
