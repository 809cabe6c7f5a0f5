WITH requests AS (
    SELECT DISTINCT request_id, split_part(coalesce(host, ''), ':', 1) AS domain,
           time_bucket(INTERVAL 5 MINUTE, received_at::TIMESTAMP) AS refreshed_at
    FROM collect_requests
), entries AS (
    SELECT domain, changed_at, change_id, removed, http_status, client_id FROM registry_changes
    UNION ALL
    SELECT domain, TIMESTAMPTZ '-infinity', NULL, false, http_status, client_id FROM domain_registry
)
SELECT request_id, q.domain, refreshed_at,
       CASE WHEN removed IS NOT false OR http_status <> 200 THEN 'unauthorized_' || q.domain
            WHEN http_status IS NULL THEN 'error_' || q.domain
            ELSE coalesce(e.client_id, 'unknown_' || q.domain) END AS client_id
FROM requests q LEFT JOIN entries e ON q.domain = e.domain AND changed_at <= refreshed_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, change_id DESC) = 1
