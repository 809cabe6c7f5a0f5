WITH merged AS (
    SELECT id, client_id, processed_at AS old_mark,
           coalesce(processed_at,
                    (SELECT min(uploaded_at) FROM export_receipts
                     WHERE log_id = id AND upload_type = 'client' AND success)) AS mark
    FROM events_log
)
SELECT id, client_id, mark::TIMESTAMP AS processed_at,
       if(mark IS NULL, 'pending', 'exported') AS export_status,
       old_mark IS NULL AND mark IS NOT NULL AS newly_marked
FROM merged
