WITH typed AS (
    SELECT line_id, line,
           if(json_type(TRY_CAST(line AS JSON)) = 'OBJECT', TRY_CAST(line AS JSON), NULL) AS j,
           j ->> 'timestamp' AS time_text
    FROM document_export
    WHERE regexp_matches(line, '\S')
)
SELECT line_id,
       j ->> '_id' AS _id,
       make_timestamp(epoch_us(TRY_CAST(
           time_text || if(regexp_matches(time_text, 'T.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ
       ))) AS timestamp,
       j ->> 'transaction_id' AS transaction_id,
       j ->> 'user_id' AS user_id,
       TRY_CAST(CAST(j -> 'amount' AS TEXT) AS DOUBLE) AS amount,
       j ->> 'currency' AS currency,
       j ->> 'transaction_type' AS transaction_type,
       j ->> 'merchant_category' AS merchant_category,
       j ->> 'merchant_name' AS merchant_name,
       CASE json_type(j, 'location') WHEN 'OBJECT' THEN {
           'country': j ->> '/location/country',
           'city': j ->> '/location/city',
           'latitude': TRY_CAST(CAST(json_extract(j, '/location/latitude') AS TEXT) AS DOUBLE),
           'longitude': TRY_CAST(CAST(json_extract(j, '/location/longitude') AS TEXT) AS DOUBLE)
       } END AS location,
       CASE json_type(j, 'device_info') WHEN 'OBJECT' THEN {
           'device_type': j ->> '/device_info/device_type',
           'os': j ->> '/device_info/os',
           'ip_address': j ->> '/device_info/ip_address'
       } END AS device_info,
       CASE CAST(j -> 'is_fraud' AS TEXT) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_fraud,
       TRY_CAST(CAST(j -> 'risk_score' AS TEXT) AS DOUBLE) AS risk_score,
       CASE json_type(j, 'metadata') WHEN 'OBJECT' THEN {
           'session_id': j ->> '/metadata/session_id',
           'user_agent': j ->> '/metadata/user_agent'
       } END AS metadata,
       if(j IS NULL, line, NULL) AS corrupt_line
FROM typed
