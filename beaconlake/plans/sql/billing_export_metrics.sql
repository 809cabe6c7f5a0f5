SELECT client_id, count(*) AS total_events, count(processed_at) AS exported_events,
       max(processed_at)::TIMESTAMP AS last_export
FROM events_log
WHERE created_at >= TIMESTAMPTZ '2025-03-20 00:00:00+00'
GROUP BY ALL
