SELECT id, site_id, e.client_id AS old_client_id, r.client_id
FROM events_log e JOIN domain_registry r ON site_id = domain
WHERE http_status = 200 AND r.client_id IS NOT NULL
  AND (e.client_id IS NULL OR regexp_matches(e.client_id, '^(unknown|unauthorized|error)_'))
