SELECT count(*) AS total_events,
       100 * avg((client_id IS NOT NULL)::INT) AS literal_percent,
       100 * avg(coalesce(NOT regexp_matches(client_id, '^(unknown|unauthorized|error)_'),
                          false)::INT) AS effective_percent
FROM events_log
WHERE created_at > TIMESTAMPTZ '2025-03-20 14:00:00+00'
