SELECT message_id, received_at, server_id, octet_length(payload)::INT AS n_bytes
FROM messages
WHERE payload IS NOT NULL
WINDOW copies AS (PARTITION BY server_id, payload ORDER BY received_at, message_id)
QUALIFY coalesce(lag(received_at) OVER copies < received_at - INTERVAL 60 SECOND, true)
