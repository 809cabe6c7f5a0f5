SELECT e.client_id, date_trunc('month', created_at)::DATE AS month, count(*) AS events,
       count(processed_at) AS exported_events, count(DISTINCT site_id) AS sites,
       count(t.client_id) > 0 AS billable,
       (count(t.client_id) * 0.00001)::DECIMAL(20, 5) AS amount
FROM events_log e LEFT JOIN tenant_configs t ON e.client_id = t.client_id
GROUP BY ALL
