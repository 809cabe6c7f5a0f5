SELECT count(*) AS total_events,
       count(*) FILTER (created_at > TIMESTAMPTZ '2025-03-19 15:00:00+00') AS last_24h
FROM events_log
