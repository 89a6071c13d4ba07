SELECT server_id, window_start, count(*) FILTER (NOT is_late) AS n,
       count(*) FILTER (NOT is_late AND status BETWEEN 400 AND 499) AS n_client_errors,
       count(*) FILTER (NOT is_late AND status BETWEEN 500 AND 599) AS n_server_errors,
       count(*) FILTER (is_late) AS n_late
FROM (SELECT server_id, status, received_at > datetime + INTERVAL 3600 SECOND AS is_late,
             time_bucket(INTERVAL 5 MINUTE, datetime) - to_minutes(unnest([0, 5])) AS window_start
      FROM live_entries)
GROUP BY server_id, window_start
