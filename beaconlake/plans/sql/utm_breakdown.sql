WITH views AS (
    SELECT *, string_split(array_to_string(string_split(split_part(url, '#', 1), '?')[2:], '?'),
                           '&') AS pieces
    FROM events_log
    WHERE event_type = 'pageview'
)
SELECT client_id,
       nullif([p[12:] FOR p IN pieces IF starts_with(p, 'utm_source=')][1], '') AS utm_source,
       nullif([p[12:] FOR p IN pieces IF starts_with(p, 'utm_medium=')][1], '') AS utm_medium,
       nullif([p[14:] FOR p IN pieces IF starts_with(p, 'utm_campaign=')][1], '') AS utm_campaign,
       count(*) AS pageviews, count(DISTINCT session_id) AS sessions,
       count(DISTINCT visitor_id) AS visitors
FROM views
GROUP BY ALL
