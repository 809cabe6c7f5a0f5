WITH requests AS (
    SELECT DISTINCT request_id, split_part(coalesce(host, ''), ':', 1) AS domain
    FROM collect_requests
)
SELECT request_id, q.domain,
       CASE WHEN r.domain IS NULL OR http_status <> 200 THEN 'unauthorized'
            WHEN http_status IS NULL THEN 'error'
            WHEN r.client_id IS NULL THEN 'unknown'
            ELSE 'attributed' END AS outcome,
       if(outcome = 'attributed', r.client_id, outcome || '_' || q.domain) AS client_id
FROM requests q LEFT JOIN domain_registry r ON q.domain = r.domain
