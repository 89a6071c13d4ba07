SELECT day_of_week, count(*) AS n FROM entries GROUP BY day_of_week
