SELECT server_id, feature, count(*) AS n, avg(value) AS mean, stddev_pop(value - lowest) AS std,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, min(value) OVER (PARTITION BY server_id, feature) AS lowest FROM live_values)
GROUP BY server_id, feature
