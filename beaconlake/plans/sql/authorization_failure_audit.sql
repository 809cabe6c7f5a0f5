WITH found AS (
    SELECT logged_at,
           nullif(regexp_extract(message, 'Domain ([^ :]+) not authorized', 1), '') AS refused,
           nullif(regexp_extract(message, 'Failed to get client config for domain ([^ :]+):', 1),
                  '') AS failed
    FROM service_logs
)
SELECT coalesce(refused, failed) AS domain, count(refused) AS refusals,
       count(*) - count(refused) AS lookup_errors,
       min(logged_at)::TIMESTAMP AS first_seen, max(logged_at)::TIMESTAMP AS last_seen,
       r.domain IS NOT NULL AS authorized, r.client_id
FROM found
LEFT JOIN domain_registry r ON r.domain = coalesce(refused, failed) AND r.http_status = 200
WHERE coalesce(refused, failed) IS NOT NULL
GROUP BY ALL
