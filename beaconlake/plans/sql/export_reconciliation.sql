WITH copies AS (
    SELECT log_id,
           count(DISTINCT export_id) FILTER (success AND upload_type = 'client') AS client_copies,
           count(DISTINCT export_id) FILTER (success AND upload_type = 'backup') AS backup_copies
    FROM export_receipts
    GROUP BY ALL
)
SELECT log_id, client_id, client_copies, backup_copies,
       CASE WHEN id IS NULL THEN 'not_in_log'
            WHEN client_copies = 0 THEN if(processed_at IS NULL, 'retry', 'lost')
            WHEN processed_at IS NULL THEN 'unmarked'
            WHEN client_copies > 1 THEN 'delivered_twice'
            WHEN backup_copies = 0 THEN 'no_backup'
            ELSE 'ok' END AS finding
FROM copies LEFT JOIN events_log ON id = log_id
