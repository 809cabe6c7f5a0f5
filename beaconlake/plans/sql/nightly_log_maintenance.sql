WITH merged AS (
    SELECT id, client_id, visitor_id, ip_address AS address, created_at,
           coalesce(processed_at,
                    (SELECT min(uploaded_at) FROM export_receipts
                     WHERE log_id = id AND upload_type = 'client' AND success)) AS mark
    FROM events_log e
    WHERE NOT EXISTS (SELECT 1 FROM subject_requests t
                      WHERE kind = 'erase' AND t.client_id = e.client_id
                        AND t.visitor_id = e.visitor_id)
)
SELECT id, client_id, visitor_id,
       if(privacy_level = 'gdpr' AND NOT regexp_full_match(address, '[0-9a-f]{64}'),
          sha256(coalesce(ip_collection.salt, '') || address), address) AS ip_address,
       if(mark IS NULL AND created_at < TIMESTAMPTZ '2025-02-18 15:00:00+00',
          TIMESTAMPTZ '2025-03-20 15:00:00+00', mark)::TIMESTAMP AS processed_at
FROM merged LEFT JOIN tenant_configs USING (client_id)
WHERE mark IS NULL OR mark >= TIMESTAMPTZ '2025-03-13 15:00:00+00'
