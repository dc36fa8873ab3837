SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, source_id DESC) AS INTEGER) AS position,
       transaction_id, timestamp, user_id, amount, currency, transaction_type, merchant_category,
       is_fraud, risk_score
FROM transactions_raw
QUALIFY position <= 50
