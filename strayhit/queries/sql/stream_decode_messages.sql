SELECT message_id, octet_length(payload)::INT AS n_bytes, line,
       CASE WHEN line IS NULL THEN 'undecodable' ELSE coalesce(outcome, 'unmatched') END AS outcome
FROM messages LEFT JOIN line_outcomes USING (line)
