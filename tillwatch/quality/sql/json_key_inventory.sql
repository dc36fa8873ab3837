WITH objects AS (
    SELECT created_at,
           unnest(['location_json', 'device_info_json', 'metadata_json']) AS column_name,
           TRY_CAST(unnest([location_json, device_info_json, metadata_json]) AS JSON) AS body
    FROM transactions_raw
)
SELECT column_name, m.key AS json_key,
       CASE
           WHEN m.type = 'VARCHAR' THEN 'string'
           WHEN m.type IN ('ARRAY', 'BOOLEAN', 'OBJECT', 'NULL') THEN lower(m.type)
           ELSE 'number'
       END AS json_type,
       count(*) AS row_count,
       min(created_at) AS first_seen,
       max(created_at) AS last_seen,
       CASE column_name
           WHEN 'location_json' THEN m.key IN ('country', 'city', 'latitude', 'longitude')
           WHEN 'device_info_json' THEN m.key IN ('device_type', 'os', 'ip_address')
           ELSE m.key IN ('session_id', 'user_agent')
       END AS is_staged
FROM objects, json_each(body) AS m
WHERE json_type(body) = 'OBJECT'
GROUP BY 1, 2, 3
