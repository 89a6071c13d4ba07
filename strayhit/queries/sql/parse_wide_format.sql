WITH fields AS (
    SELECT line_id, regexp_extract(line,
        '^([^ \n]+) [^ \n]+ ([^ \n]+) \[(.*?)\] "(.*?)" (\d+) (-|\d+)( "([^"]*)" "([^"]*)")?',
        ['client', 'user_name', 'time', 'request', 'status', 'size', 'tail', 'referrer', 'agent']) AS f
    FROM access_lines
),
parts AS (
    SELECT *, regexp_extract(f.time,
        '^(\d\d?/[A-Za-z]{3}/\d{4}:\d\d?:\d\d?:[0-5]?\d)(?: | Z| ([+-])(\d\d):?([0-5]\d))?$',
        ['clock', 'sign', 'hours', 'minutes']) AS t
    FROM fields
),
typed AS (
    SELECT *, try_strptime(t.clock, '%d/%b/%Y:%H:%M:%S') AS local_time,
           coalesce(try_cast(t.sign || '1' AS INT)
                    * (try_cast(t.hours AS INT) * 60 + try_cast(t.minutes AS INT)), 0) AS offset_minutes,
           try_cast(f.status AS BIGINT) AS status
    FROM parts
)
SELECT line_id, f.client, nullif(f.user_name, '-') AS user_name,
       local_time - to_minutes(offset_minutes) AS datetime, f.request, status,
       try_cast(nullif(f.size, '-') AS BIGINT) AS size_bytes,
       CASE WHEN f.tail <> '' THEN nullif(f.referrer, '-') END AS referrer,
       CASE WHEN f.tail <> '' THEN nullif(f.agent, '-') END AS agent
FROM typed
WHERE year(local_time) BETWEEN 1900 AND 2200 AND abs(offset_minutes) <= 18 * 60 AND status IS NOT NULL
