WITH purchases AS (
    SELECT id, client_id, visitor_id, event_ts, json_extract(raw_event_data, '$.eventData') AS data,
           if(json_type(data, '$.order_id') = 'VARCHAR', data ->> '$.order_id', NULL) AS order_id,
           if(json_type(data, '$.currency') = 'VARCHAR', data ->> '$.currency', NULL) AS currency,
           if(json_type(data, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              data ->> '$.value', NULL)::DOUBLE AS amount
    FROM events_log
    WHERE event_type = 'purchase'
), firsts AS (
    SELECT * FROM purchases
    QUALIFY order_id IS NULL
         OR row_number() OVER (PARTITION BY client_id, order_id ORDER BY event_ts, id) = 1
), views AS (
    SELECT id, client_id, visitor_id, event_ts,
           string_split(array_to_string(string_split(split_part(url, '#', 1), '?')[2:], '?'), '&')
               AS pieces,
           [p[12:] FOR p IN pieces IF starts_with(p, 'utm_source=')][1] AS source
    FROM events_log
    WHERE event_type = 'pageview'
), credited AS (
    SELECT *, (SELECT source FROM views v
               WHERE source <> '' AND v.client_id IS NOT DISTINCT FROM o.client_id
                 AND v.visitor_id = o.visitor_id AND v.event_ts <= o.event_ts
               ORDER BY v.event_ts DESC, v.id DESC LIMIT 1) AS utm_source
    FROM firsts o
)
SELECT client_id, utm_source, currency, count(*) AS orders, coalesce(sum(amount), 0) AS revenue
FROM credited
GROUP BY ALL
