WITH hourly AS (
    SELECT server_id, date_trunc('hour', datetime) AS hour_start, count(*) AS n FROM entries GROUP BY ALL
),
sums AS (
    SELECT h.server_id, h.hour_start, h.n, count(b.n)::INT AS active_hours,
           coalesce(sum(b.n), 0) AS total, 168 * coalesce(sum(b.n * b.n), 0) - total * total AS spread
    FROM hourly h
    LEFT JOIN hourly b ON b.server_id IS NOT DISTINCT FROM h.server_id
                      AND b.hour_start >= h.hour_start - INTERVAL 168 HOUR AND b.hour_start < h.hour_start
    GROUP BY h.server_id, h.hour_start, h.n
)
SELECT server_id, hour_start, n, active_hours, total / 168 AS baseline_mean,
       sqrt(spread) / 168 AS baseline_std,
       active_hours > 0 AND (168 * n - total) * abs(168 * n - total) > 9 * spread AS spike
FROM sums
