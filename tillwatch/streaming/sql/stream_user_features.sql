SELECT user_id,
       count(*) AS event_count,
       count(*) FILTER (is_fraud) AS fraud_events,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount,
       max(risk_score) AS max_risk_score,
       min(transaction_timestamp) AS first_seen,
       max(transaction_timestamp) AS last_seen,
       last(country ORDER BY transaction_timestamp, source_id) AS last_country,
       last(device_type ORDER BY transaction_timestamp, source_id) AS last_device_type,
       last(ip_address ORDER BY transaction_timestamp, source_id) AS last_ip_address
FROM $cleaned_versions
WHERE is_valid_transaction_id AND is_valid_user_id AND is_valid_amount
GROUP BY user_id
