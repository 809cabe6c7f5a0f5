WITH waits AS (
    SELECT client_id, if(export_schedule = 'daily', 24, 1) AS schedule_hours, created_at,
           (epoch_us(processed_at) - epoch_us(created_at)) / 3.6e9 AS lag
    FROM events_log LEFT JOIN tenant_configs USING (client_id)
    WHERE created_at IS NOT NULL
)
SELECT client_id, schedule_hours, count(lag) AS exported,
       median(lag) AS median_lag_hours, max(lag) AS max_lag_hours,
       count(*) - count(lag) AS pending,
       count(*) FILTER (lag IS NULL AND created_at + to_hours(schedule_hours)
                                        < TIMESTAMPTZ '2025-03-20 15:00:00+00') AS overdue,
       (min(created_at) FILTER (lag IS NULL))::TIMESTAMP AS oldest_pending
FROM waits
GROUP BY client_id, schedule_hours
