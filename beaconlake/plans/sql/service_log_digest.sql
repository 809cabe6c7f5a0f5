SELECT collector, logged_at::DATE AS day, count(*) AS records,
       count(*) FILTER (message LIKE 'ERROR:%') AS errors,
       count(*) FILTER (message LIKE 'WARNING:%') AS warnings,
       count(*) FILTER (message LIKE '%Processing batch%') AS batches,
       count(*) FILTER (message LIKE '%Bulk inserted%') AS inserts,
       count(*) FILTER (message LIKE '%Database error%') AS insert_failures,
       count(*) FILTER (message ILIKE '%pool%') AS pool_mentions,
       coalesce(sum(TRY_CAST(regexp_extract(message, 'Bulk inserted ([0-9]{1,9}) events', 1)
                             AS INT)), 0)::BIGINT AS events_inserted
FROM service_logs
GROUP BY ALL
