SELECT export_id, upload_type AS target, max(uploaded_at)::TIMESTAMP AS export_time,
       count(DISTINCT log_id) AS event_count,
       count(DISTINCT log_id) FILTER (NOT success) AS failed_events,
       min(created_at)::TIMESTAMP AS range_start, max(created_at)::TIMESTAMP AS range_end
FROM export_receipts LEFT JOIN events_log ON id = log_id
GROUP BY ALL
