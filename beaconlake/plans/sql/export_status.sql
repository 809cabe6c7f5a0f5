SELECT count(*) AS total_events, count(processed_at) AS exported_events,
       count(*) - count(processed_at) AS pending_events,
       max(processed_at)::TIMESTAMP AS latest_export
FROM events_log
