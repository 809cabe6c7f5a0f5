WITH backlog AS (
    SELECT client_id, count(*) AS pending_events
    FROM events_log
    WHERE processed_at IS NULL
    GROUP BY ALL
)
SELECT b.client_id,
       CASE WHEN t.client_id IS NULL THEN 'no_config'
            WHEN client_bucket <> ''
                 AND coalesce(lower(export_format), 'json') IN ('json', 'csv', 'parquet')
                 THEN 'exported'
            ELSE 'bad_config' END AS status,
       if(status = 'exported', coalesce(lower(export_format), 'json'), NULL) AS format,
       pending_events,
       if(status = 'exported', pending_events, 0) AS client_events,
       if(backup_bucket <> '', client_events, 0) AS backup_events,
       pending_events - client_events AS still_pending
FROM backlog b LEFT JOIN tenant_configs t ON b.client_id = t.client_id
