SELECT regexp_replace(line, '(?s)".*"', '""')
           .regexp_replace('[0-9]+', '9', 'g')
           .regexp_replace('[A-Za-z]+', 'a', 'g') AS shape,
       count(*) AS n, count(DISTINCT server_id) AS n_servers, min(line_id) AS first_line_id
FROM access_lines ANTI JOIN line_fields USING (line)
GROUP BY shape
