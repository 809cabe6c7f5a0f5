WITH purchases AS (
    SELECT id, client_id, event_ts, json_extract(raw_event_data, '$.eventData') AS data,
           if(json_type(data, '$.order_id') = 'VARCHAR', data ->> '$.order_id', NULL) AS order_id,
           json_extract(data, '$.items[*]') AS items
    FROM events_log
    WHERE event_type = 'purchase'
), firsts AS (
    SELECT * FROM purchases
    QUALIFY order_id IS NULL
         OR row_number() OVER (PARTITION BY client_id, order_id ORDER BY event_ts, id) = 1
), lines AS (
    SELECT *, items[line_no] AS item
    FROM (SELECT *, unnest(if(len(items) > 0, generate_series(1, len(items)), [0])) AS line_no
          FROM firsts)
)
SELECT id, line_no::INT AS line_no, client_id, order_id,
       if(json_type(data, '$.currency') = 'VARCHAR', data ->> '$.currency', NULL) AS currency,
       if(json_type(data, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          data ->> '$.value', NULL)::DOUBLE AS order_value,
       if(json_type(item, '$.product_id') = 'VARCHAR', item ->> '$.product_id', NULL) AS product_id,
       if(json_type(item, '$.quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          item ->> '$.quantity', NULL)::DOUBLE AS quantity,
       if(json_type(item, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          item ->> '$.price', NULL)::DOUBLE AS price,
       quantity * price AS amount
FROM lines
