WITH requests AS (
    SELECT access_id, epoch_us(received_at) AS micros,
           CASE WHEN x_forwarded_for <> ''
                THEN regexp_replace(split_part(x_forwarded_for, ',', 1),
                                    '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
                WHEN x_real_ip <> '' THEN x_real_ip
                ELSE peer_ip END AS address
    FROM access_log
)
SELECT access_id, address,
       count(*) OVER (PARTITION BY address ORDER BY micros
                      RANGE BETWEEN 60000000 PRECEDING AND CURRENT ROW) AS offered
FROM requests
