SELECT id, event_id, client_id, visitor_id, created_at::TIMESTAMP AS created_at
FROM events_log e
WHERE NOT EXISTS (SELECT 1 FROM subject_requests t
                  WHERE kind = 'erase' AND t.client_id = e.client_id
                    AND t.visitor_id = e.visitor_id)
