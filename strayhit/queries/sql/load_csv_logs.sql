SELECT record_id, file_name, layout,
       CASE WHEN layout IS NULL THEN 'no_layout'
            WHEN NOT is_well_formed THEN 'malformed'
            WHEN status IS NULL THEN 'bad_value' ELSE 'loaded' END AS outcome,
       e.ip, e.request, hour, day_of_week, status
FROM csv_data LEFT JOIN csv_entries e USING (record_id)
