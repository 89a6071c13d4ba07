SELECT hour, day_of_week, status,
       count(*) FILTER (source = 'lines') AS n_lines,
       count(*) FILTER (source = 'messages') AS n_messages,
       count(*) FILTER (source = 'csv') AS n_csv,
       count(*) FILTER (source = 'exported') AS n_exported,
       count(*) AS n
FROM (SELECT 'lines' AS source, hour, day_of_week, status FROM entries
      UNION ALL SELECT 'messages', hour, day_of_week, status FROM live_entries
      UNION ALL SELECT 'csv', hour, day_of_week, status FROM csv_entries
      UNION ALL SELECT 'exported', hour, day_of_week, status FROM current_exports)
GROUP BY ALL
