-- The definitions that all statements share: each source parsed, and the charts of its entries.
WITH
messages AS (
    SELECT message_id, make_timestamp(epoch_us(received_at)) AS received_at, server_id, payload,
           try(decode(payload)) AS line
    FROM log_messages
),
exports AS (
    SELECT request_id, make_timestamp(epoch_us(exported_at)) AS exported_at, ip,
           datetime AS time_text, request, status AS status_text
    FROM request_records
),

csv_texts AS (
    SELECT record_id, file_name, is_header,
           CASE WHEN is_header THEN regexp_replace(csv_text, '^\x{FEFF}', '') ELSE csv_text END AS text
    FROM (SELECT *, record_id = min(record_id) OVER (PARTITION BY file_name) AS is_header
          FROM csv_records)
),
csv_cells AS (
    SELECT record_id, file_name, is_header,
           CASE WHEN text <> '' AND regexp_full_match(text || ',', '(("([^"]|"")*"|[^,"\r\n]*),)+')
                THEN [nullif(replace(regexp_replace(cell, '(?s)^"(.*)"$', '\1'), '""', '"'), '')
                      FOR cell IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,"\r\n]*),', 1)]
           END AS cells
    FROM csv_texts
),
csv_data AS (
    SELECT d.record_id, d.file_name, d.cells,
           coalesce(len(d.cells) = len(h.cells), false) AS is_well_formed,
           CASE WHEN list_has_all(h.cells, ['line']) THEN 'lines'
                WHEN list_has_all(h.cells, ['ip', 'datetime', 'request', 'status']) THEN 'parsed'
                WHEN list_has_all(h.cells, ['ip', 'hour', 'day_of_week', 'status']) THEN 'features'
           END AS layout,
           d.cells[list_position(h.cells, 'line')] AS line,
           d.cells[list_position(h.cells, 'ip')] AS ip,
           d.cells[list_position(h.cells, 'datetime')] AS time_text,
           d.cells[list_position(h.cells, 'request')] AS request,
           d.cells[list_position(h.cells, 'status')] AS status_text,
           d.cells[list_position(h.cells, 'hour')] AS hour_text,
           d.cells[list_position(h.cells, 'day_of_week')] AS weekday_text
    FROM csv_cells d JOIN csv_cells h USING (file_name)
    WHERE h.is_header AND NOT d.is_header
),

line_fields AS (
    SELECT line, f.ip, f.time_text, f.request, f.status_text
    FROM (SELECT line, regexp_extract(line, '^(\d+(?:\.\d+){3}) - - \[(.*?)\] "(.*?)" (\d+) -',
                                      ['ip', 'time_text', 'request', 'status_text']) AS f
          FROM (SELECT line FROM access_lines
                UNION SELECT line FROM messages
                UNION SELECT line FROM csv_data))
    WHERE f.ip <> ''
),
time_parts AS (
    SELECT time_text,
           regexp_extract(time_text,
               '^(\d\d?/[A-Za-z]{3}/\d{4}):(\d\d?):(\d\d?):(\d\d?)(?: | Z| ([+-])(\d\d):?([0-5]\d))?$',
               ['day', 'h', 'm', 's', 'sign', 'offset_h', 'offset_m']) AS p
    FROM (SELECT time_text FROM line_fields
          UNION SELECT time_text FROM exports
          UNION SELECT time_text FROM csv_data)
),
time_values AS (
    SELECT time_text, try_strptime(p.day, '%d/%b/%Y')::DATE AS log_date,
           try_cast(p.h AS INT) AS h, try_cast(p.m AS INT) AS m, try_cast(p.s AS INT) AS s,
           coalesce(try_cast(p.sign || '1' AS INT)
                    * (try_cast(p.offset_h AS INT) * 60 + try_cast(p.offset_m AS INT)), 0) AS offset_minutes
    FROM time_parts
),
valid_times AS (
    SELECT time_text, log_date, offset_minutes, h AS hour, (isodow(log_date) - 1)::INT AS day_of_week,
           log_date + to_seconds(h * 3600 + m * 60 + s) AS local_time,
           local_time - to_minutes(offset_minutes) AS datetime
    FROM time_values
    WHERE year(log_date) BETWEEN 1900 AND 2200 AND h < 24 AND m < 60 AND s < 60
      AND abs(offset_minutes) <= 18 * 60
),
valid_statuses AS (
    SELECT status_text, try_cast(status_text AS BIGINT) AS status
    FROM (SELECT status_text FROM line_fields
          UNION SELECT status_text FROM exports
          UNION SELECT status_text FROM csv_data)
    WHERE regexp_full_match(status_text, '\d+') AND status IS NOT NULL
),
line_outcomes AS (
    SELECT line, CASE WHEN datetime IS NULL THEN 'bad_time'
                      WHEN status IS NULL THEN 'bad_status' ELSE 'entry' END AS outcome
    FROM line_fields LEFT JOIN valid_times USING (time_text) LEFT JOIN valid_statuses USING (status_text)
),
valid_lines AS (
    SELECT * FROM line_fields JOIN valid_times USING (time_text) JOIN valid_statuses USING (status_text)
),

entries AS (SELECT * FROM access_lines JOIN valid_lines USING (line)),
live_entries AS (SELECT * FROM messages JOIN valid_lines USING (line)),
current_exports AS (
    SELECT * FROM exports JOIN valid_times USING (time_text) JOIN valid_statuses USING (status_text)
    QUALIFY row_number() OVER (
        PARTITION BY request_id
        ORDER BY exported_at DESC, status DESC, datetime DESC, local_time DESC,
                 ip DESC NULLS LAST, request DESC NULLS LAST) = 1
),
csv_entries AS (
    SELECT record_id, v.ip, v.request, hour, day_of_week, status
    FROM csv_data JOIN valid_lines v USING (line)
    WHERE is_well_formed AND layout = 'lines'
    UNION ALL
    SELECT record_id, ip, request, hour, day_of_week, status
    FROM csv_data JOIN valid_times USING (time_text) JOIN valid_statuses USING (status_text)
    WHERE is_well_formed AND layout = 'parsed'
    UNION ALL
    SELECT record_id, ip, NULL, try_cast(hour_text AS INT), try_cast(weekday_text AS INT), status
    FROM csv_data JOIN valid_statuses USING (status_text)
    WHERE is_well_formed AND layout = 'features'
      AND regexp_full_match(hour_text, '0*(1?\d|2[0-3])') AND regexp_full_match(weekday_text, '0*[0-6]')
),

entry_values AS (
    SELECT line_id, ip, unnest(['hour', 'day_of_week', 'status']) AS feature,
           unnest([hour, day_of_week, status]) AS value
    FROM entries
),
live_values AS (
    SELECT server_id, unnest(['hour', 'day_of_week', 'status']) AS feature,
           unnest([hour, day_of_week, status]) AS value
    FROM live_entries
),

-- Each entry is charted twice: with all others, and with those of its server.
charted AS (
    SELECT 'all' AS scope, NULL AS server_id, hour FROM entries
    UNION ALL
    SELECT concat('server ', server_id), server_id, hour FROM entries
),
hour_ranges AS (
    SELECT scope, server_id, count(*) AS n, min(hour) AS lo, max(hour) AS hi,
           stddev_samp(hour) * pow(count(*), -0.2) AS bandwidth
    FROM charted GROUP BY ALL
),
histograms AS (
    SELECT b.scope, b.server_id, bin::INT AS bin,
           low + bin * width / 24 AS bin_lo, low + (bin + 1) * width / 24 AS bin_hi, count(hour) AS n
    FROM (SELECT scope, server_id, (CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END)::DOUBLE AS low,
                 greatest(hi - lo, 1) AS width, unnest(range(24)) AS bin
          FROM hour_ranges) b
    LEFT JOIN charted c ON c.scope = b.scope AND bin * width <= (hour - low) * 24
                       AND ((hour - low) * 24 < (bin + 1) * width OR bin = 23)
    GROUP BY ALL
),
densities AS (
    SELECT scope, g.server_id, grid_idx::INT AS grid_idx, x, bandwidth,
           sum(k * exp(-pow((x - hour) / bandwidth, 2) / 2)) / sqrt(2 * pi()) / bandwidth / n AS density,
           density * n * (hi - lo) / 24 AS scaled
    FROM (SELECT *, lo + grid_idx * (hi - lo) / 199 AS x
          FROM (SELECT *, unnest(range(200)) AS grid_idx FROM hour_ranges WHERE lo < hi)) g
    JOIN (SELECT scope, hour, count(*) AS k FROM charted GROUP BY ALL) USING (scope)
    GROUP BY scope, g.server_id, grid_idx, x, bandwidth, n, lo, hi
)
