SELECT DISTINCT _id, stored_at, timestamp, transaction_id, user_id, amount, is_fraud
FROM transaction_docs
