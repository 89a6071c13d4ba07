SELECT server_id, collected_on, count(*) AS n_lines,
       count(*) FILTER (outcome IS NULL) AS n_unmatched,
       count(*) FILTER (outcome = 'bad_time') AS n_bad_time,
       count(*) FILTER (outcome = 'bad_status') AS n_bad_status,
       count(*) FILTER (outcome = 'entry') AS n_entries,
       min(line_id) FILTER (outcome <> 'entry') AS first_bad_line_id,
       first_bad_line_id IS NULL AS accepted
FROM access_lines LEFT JOIN line_outcomes USING (line)
GROUP BY server_id, collected_on
