SELECT id, event_type, site_id, created_at::TIMESTAMP AS created_at,
       coalesce(regexp_extract(client_id, '^[a-z]+'), 'missing') AS cause,
       regexp_replace(client_id, '^[a-z]+_', '') AS domain
FROM events_log
WHERE client_id IS NULL OR regexp_matches(client_id, '^(unknown|unauthorized|error)_')
