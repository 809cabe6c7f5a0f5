WITH backups AS (
    SELECT log_id, min(uploaded_at)::DATE AS day
    FROM export_receipts
    WHERE upload_type = 'backup' AND success
    GROUP BY ALL
)
SELECT client_id, day, count(*) AS metered_events, (count(*) * 0.00001)::DECIMAL(20, 5) AS amount
FROM backups LEFT JOIN events_log ON id = log_id
GROUP BY ALL
