SELECT created_at::DATE AS ingest_date, count(*) AS events, count(DISTINCT client_id) AS clients,
       count(*) - count(processed_at) AS pending,
       sum(strlen(raw_event_data))::BIGINT AS payload_bytes, min(id) AS min_id, max(id) AS max_id
FROM events_log
GROUP BY ALL
