SELECT client_id,
       regexp_full_match(client_id, '[A-Za-z0-9_-]{3,100}') AS id_ok,
       coalesce(client_bucket, '') <> '' AS bucket_ok,
       coalesce(lower(export_format), 'json') AS format,
       format IN ('json', 'csv', 'parquet') AS format_ok,
       id_ok AND bucket_ok AND format_ok AS valid
FROM tenant_configs
