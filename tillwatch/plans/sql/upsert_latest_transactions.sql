SELECT transaction_id, source_id, created_at, transaction_timestamp, user_id, amount, is_fraud,
       risk_score
FROM $latest_versions
