SELECT id, client_id,
       row_number() OVER (PARTITION BY client_id ORDER BY created_at NULLS LAST, id) AS position,
       event_id, event_type, site_id, created_at::TIMESTAMP AS created_at
FROM events_log
WHERE processed_at IS NULL
