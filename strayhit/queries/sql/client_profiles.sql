SELECT ip, count(*) AS n, count(*) FILTER (status BETWEEN 400 AND 599) AS n_errors,
       min(datetime) AS first_seen, max(datetime) AS last_seen, count(DISTINCT log_date) AS n_days,
       count(DISTINCT server_id) AS n_servers, count(DISTINCT request) AS n_distinct_requests,
       first(hour ORDER BY n_in_hour DESC, hour) AS usual_hour
FROM (SELECT *, count(*) OVER (PARTITION BY ip, hour) AS n_in_hour FROM entries)
GROUP BY ip
