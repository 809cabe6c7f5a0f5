WITH history AS (
    SELECT client_id,
           max(processed_at) AS last_export,
           count(*) FILTER (processed_at IS NULL) AS pending
    FROM events_log
    GROUP BY ALL
)
SELECT client_id,
       if(export_schedule = 'daily', 24, 1) AS schedule_hours,
       last_export,
       CASE WHEN coalesce(client_bucket, '') = ''
                 OR coalesce(lower(export_format), 'json') NOT IN ('json', 'csv', 'parquet')
                 THEN 'bad_config'
            WHEN last_export > TIMESTAMPTZ '2025-03-20 15:00:00+00' - to_hours(schedule_hours)
                 THEN 'not_due'
            WHEN coalesce(pending, 0) = 0 THEN 'nothing_pending'
            ELSE 'exported' END AS status,
       if(status = 'exported', pending, 0) AS client_events,
       if(backup_bucket <> '', client_events, 0) AS backup_events,
       coalesce(pending, 0) - client_events AS still_pending
FROM tenant_configs LEFT JOIN history USING (client_id)
