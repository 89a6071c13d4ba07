WITH names AS (
    SELECT file_name, unnest(range(len(cells)))::INT AS column_index, unnest(cells) AS column_name
    FROM csv_cells WHERE is_header
),
cell_values AS (
    SELECT file_name, record_id, unnest(range(len(cells)))::INT AS column_index, unnest(cells) AS value
    FROM csv_data WHERE is_well_formed
)
SELECT file_name, column_index, column_name,
       CASE count(value)
           WHEN 0 THEN 'empty'
           WHEN count(try_cast(value AS BIGINT)) FILTER (regexp_full_match(value, '[+-]?\d+')) THEN 'integer'
           WHEN count(*) FILTER (regexp_full_match(value, '[+-]?\d+(\.\d+)?')) THEN 'double'
           ELSE 'string'
       END AS inferred_type,
       count(value) AS n_values, count(record_id) - count(value) AS n_null
FROM names LEFT JOIN cell_values USING (file_name, column_index)
GROUP BY file_name, column_index, column_name
