-- Every raw row with its fields cleaned, before any version is dropped.
WITH parsed AS (
    SELECT *,
           TRY_CAST(location_json AS JSON) AS place,
           TRY_CAST(device_info_json AS JSON) AS device,
           TRY_CAST(metadata_json AS JSON) AS client
    FROM transactions_raw
)
SELECT source_id, created_at,
       trim(p.transaction_id, ' ') AS transaction_id,
       trim(p.user_id, ' ') AS user_id,
       CAST(abs(ifnull(p.amount, 0)) AS DECIMAL(15, 2)) AS amount,
       upper(trim(currency, ' ')) AS currency,
       lower(trim(transaction_type, ' ')) AS transaction_type,
       lower(trim(merchant_category, ' ')) AS merchant_category,
       trim(merchant_name, ' ') AS merchant_name,
       trim(place ->> 'country', ' ') AS country,
       trim(place ->> 'city', ' ') AS city,
       TRY_CAST(place ->> 'latitude' AS DECIMAL(9, 6)) AS latitude,
       TRY_CAST(place ->> 'longitude' AS DECIMAL(9, 6)) AS longitude,
       lower(trim(device ->> 'device_type', ' ')) AS device_type,
       trim(device ->> 'os', ' ') AS os,
       trim(device ->> 'ip_address', ' ') AS ip_address,
       is_fraud IS TRUE AS is_fraud,
       CAST(least(greatest(ifnull(risk_score, 0), 0), 1) AS DECIMAL(5, 3)) AS risk_score,
       p.timestamp AS transaction_timestamp,
       trim(client ->> 'session_id', ' ') AS session_id,
       trim(client ->> 'user_agent', ' ') AS user_agent,
       epoch_us(p.timestamp) / 1e6 AS transaction_epoch,
       CAST(hour(p.timestamp) AS INTEGER) AS transaction_hour,
       CAST(dayofweek(p.timestamp) AS INTEGER) AS transaction_day_of_week,
       (trim(p.transaction_id, ' ') <> '') IS TRUE AS is_valid_transaction_id,
       (trim(p.user_id, ' ') <> '') IS TRUE AS is_valid_user_id,
       (p.amount <> 0) IS TRUE AS is_valid_amount
FROM parsed AS p
