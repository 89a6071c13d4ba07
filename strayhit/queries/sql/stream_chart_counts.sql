SELECT 'hour' AS chart, hour AS bucket, count(*) AS n, max(received_at) AS last_received_at
FROM live_entries GROUP BY hour
UNION ALL
SELECT 'day_of_week', day_of_week, count(*), max(received_at) FROM live_entries GROUP BY day_of_week
