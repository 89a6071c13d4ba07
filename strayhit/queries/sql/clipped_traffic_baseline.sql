WITH RECURSIVE passes AS (
    SELECT server_id, count(*) AS n_hours, 0 AS rounds, list(n) AS counts
    FROM (SELECT server_id, count(*) AS n FROM entries GROUP BY server_id, date_trunc('hour', datetime))
    GROUP BY server_id
    UNION ALL
    SELECT server_id, n_hours, rounds + 1, kept
    FROM (SELECT *, [c FOR c IN counts IF (k * c - total) * (k * c - total) <= 9 * spread] AS kept
          FROM (SELECT *, len(counts) AS k, list_sum(counts) AS total,
                       k * list_sum([c * c FOR c IN counts]) - total * total AS spread
                FROM passes))
    WHERE len(kept) < k
)
SELECT server_id, n_hours, len(counts) AS n_kept, rounds, list_avg(counts) AS mean,
       list_stddev_pop(counts) AS std, list_max(counts) AS max_kept
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY server_id)
