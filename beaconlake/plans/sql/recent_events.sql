SELECT id,
       (row_number() OVER (ORDER BY created_at DESC, id DESC))::INT AS position,
       event_type, site_id, created_at::TIMESTAMP AS created_at, session_id
FROM events_log
WHERE created_at IS NOT NULL
QUALIFY position <= 10
