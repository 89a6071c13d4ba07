WITH tagged AS (
    SELECT feature, value, true AS is_history FROM entry_values
    UNION ALL SELECT feature, value, false FROM live_values
),
summaries AS (
    SELECT feature, count(*) FILTER (is_history) AS history_total,
           count(*) FILTER (NOT is_history) AS live_total,
           avg(value) FILTER (is_history) AS history_mean,
           avg(value) FILTER (NOT is_history) AS live_mean,
           stddev_pop(value) FILTER (is_history) AS history_std
    FROM tagged GROUP BY feature
),
frequencies AS (
    SELECT feature, count(*) FILTER (is_history) AS n_history, count(*) FILTER (NOT is_history) AS n_live
    FROM tagged GROUP BY feature, value
)
SELECT feature, history_mean, live_mean, (live_mean - history_mean) / nullif(history_std, 0) AS mean_shift,
       sum(abs(n_history / history_total - n_live / live_total)) / 2 AS total_variation,
       sum(CASE WHEN n_history = 0 THEN n_live ELSE 0 END)::BIGINT AS n_unseen
FROM summaries JOIN frequencies USING (feature)
WHERE history_total > 0 AND live_total > 0
GROUP BY ALL
