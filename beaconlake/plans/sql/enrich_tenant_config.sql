SELECT id, e.client_id, t.client_id IS NOT NULL AS config_found, privacy_level,
       ip_collection.enabled AS ip_enabled, ip_collection.hash_required AS hash_required,
       consent.required AS consent_required, consent.default_behavior AS consent_default
FROM events_log e LEFT JOIN tenant_configs t ON e.client_id = t.client_id
