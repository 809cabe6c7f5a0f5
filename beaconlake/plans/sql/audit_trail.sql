SELECT id, visitor_id,
       row_number() OVER (PARTITION BY visitor_id ORDER BY created_at NULLS LAST, id) AS position,
       client_id, site_id, event_type,
       created_at::TIMESTAMP AS created_at, processed_at::TIMESTAMP AS processed_at
FROM events_log
WHERE visitor_id IN (SELECT visitor_id FROM subject_requests WHERE kind = 'audit')
