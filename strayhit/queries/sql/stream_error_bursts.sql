WITH failures AS (
    SELECT ip, datetime, request,
           datetime > lag(datetime) OVER (PARTITION BY ip ORDER BY datetime) + INTERVAL 60 SECOND AS opens
    FROM live_entries WHERE status BETWEEN 400 AND 599
)
SELECT ip, min(datetime) AS started_at, max(datetime) AS ended_at, count(*) AS n,
       count(DISTINCT request) AS n_distinct_requests
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY datetime) AS run FROM failures)
GROUP BY ip, run
HAVING count(*) >= 5
