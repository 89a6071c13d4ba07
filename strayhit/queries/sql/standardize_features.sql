SELECT line_id, max(z) FILTER (feature = 'hour') AS hour_z,
       max(z) FILTER (feature = 'day_of_week') AS day_of_week_z,
       max(z) FILTER (feature = 'status') AS status_z
FROM (SELECT *, coalesce((value - avg(value) OVER w) / nullif(stddev_pop(value) OVER w, 0), 0) AS z
      FROM entry_values WINDOW w AS (PARTITION BY feature))
GROUP BY line_id
