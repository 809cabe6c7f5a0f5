SELECT first(request_id ORDER BY received_at, request_id) AS request_id,
       min(received_at)::TIMESTAMP AS received_at, host,
       count(DISTINCT request_id) - 1 AS resends
FROM collect_requests r
WHERE body IS NOT NULL
GROUP BY body, host, r.received_at::DATE
