SELECT if(processed_at IS NULL, 'pending', 'exported') AS status, count(*) AS events,
       avg(epoch_us(TIMESTAMPTZ '2025-03-20 15:00:00+00') - epoch_us(created_at)) / 3.6e9
           AS avg_age_hours
FROM events_log
WHERE created_at > TIMESTAMPTZ '2025-03-19 15:00:00+00'
GROUP BY ALL
