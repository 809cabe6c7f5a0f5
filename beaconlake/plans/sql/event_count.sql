SELECT count(*) AS total_events
FROM events_log
