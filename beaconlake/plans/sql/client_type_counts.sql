SELECT client_id, event_type, count(*) AS events
FROM events_log
WHERE created_at >= TIMESTAMPTZ '2025-03-19 15:00:00+00'
GROUP BY ALL
