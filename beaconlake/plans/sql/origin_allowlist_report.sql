WITH requests AS (
    SELECT *, lower(split_part(replace(replace(origin, 'http://', ''), 'https://', ''), ':', 1))
                  AS origin_domain
    FROM access_log
    WHERE origin <> ''
)
SELECT origin_domain,
       origin_domain IN (SELECT domain FROM domain_registry WHERE http_status = 200) AS allowed,
       count(*) AS requests, count(*) FILTER (http_method = 'OPTIONS') AS preflights,
       min(received_at)::TIMESTAMP AS first_seen, max(received_at)::TIMESTAMP AS last_seen
FROM requests
GROUP BY origin_domain
