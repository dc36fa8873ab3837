SELECT DISTINCT
       _id AS source_id, timestamp, transaction_id, user_id,
       TRY_CAST(CAST(amount AS TEXT) AS DECIMAL(15, 2)) AS amount,
       currency, transaction_type, merchant_category, merchant_name,
       is_fraud IS TRUE AS is_fraud,
       TRY_CAST(CAST(risk_score AS TEXT) AS DECIMAL(5, 3)) AS risk_score,
       CAST(to_json(location) AS TEXT) AS location_json,
       CAST(to_json(device_info) AS TEXT) AS device_info_json,
       CAST(to_json(metadata) AS TEXT) AS metadata_json,
       TIMESTAMP '2024-03-15' AS created_at
FROM transaction_docs
WHERE _id NOT IN (SELECT source_id FROM $raw_contract_violations)
