SELECT log_date, hour, status, day_of_week, count(*) AS n,
       count(DISTINCT collected_on) AS n_deliveries, max(collected_on) AS last_collected_on
FROM entries GROUP BY ALL
