WITH winners AS (
    SELECT * FROM registry_changes
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT domain, http_status, client_id, change_id FROM winners WHERE NOT removed
UNION ALL
SELECT domain, http_status, client_id, NULL FROM domain_registry ANTI JOIN winners USING (domain)
