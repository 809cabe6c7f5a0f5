WITH interactions AS (
    SELECT *, json_extract(raw_event_data, '$.eventData.' || CASE event_type
                  WHEN 'click' THEN 'element' WHEN 'file_download' THEN 'file'
                  WHEN 'video_play' THEN 'video_id' ELSE 'feature' END) AS member
    FROM events_log
    WHERE event_type IN ('click', 'file_download', 'video_play', 'feature_used', 'text_copy')
)
SELECT client_id, event_type,
       CASE WHEN event_type = 'text_copy' THEN path
            WHEN json_type(member) = 'VARCHAR' THEN member ->> '$' END AS target,
       count(*) AS events, count(DISTINCT visitor_id) AS visitors,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY client_id, event_type) AS percent
FROM interactions
GROUP BY client_id, event_type, target
