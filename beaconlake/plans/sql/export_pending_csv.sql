SELECT id, event_id, event_type, session_id, visitor_id, site_id,
       replace(strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS timestamp,
       url, path, user_agent, ip_address,
       replace(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS created_at,
       raw_event_data, client_id
FROM events_log
WHERE processed_at IS NULL
