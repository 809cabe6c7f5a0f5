WITH checked AS (
    SELECT id, client_id, ip_address AS address, coalesce(ip_collection.salt, '') AS salt,
           (privacy_level = 'gdpr'
            AND NOT regexp_full_match(ip_address, '[0-9a-f]{64}')) IS TRUE AS hashed
    FROM events_log LEFT JOIN tenant_configs USING (client_id)
)
SELECT id, client_id, if(hashed, sha256(salt || address), address) AS ip_address, hashed
FROM checked
