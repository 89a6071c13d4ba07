SELECT line_id, feature, ip, value AS feature_value,
       (value - avg(value) OVER w) / nullif(stddev_pop(value) OVER w, 0) AS z
FROM entry_values
WINDOW w AS (PARTITION BY feature)
QUALIFY abs(z) > 3
