SELECT DISTINCT d._id AS source_id, p.user_id, d.timestamp, d.amount,
       p.fraud_rate AS user_fraud_rate, p.max_risk_score AS user_max_risk_score
FROM transaction_docs AS d
JOIN $user_profiles AS p ON p.user_id = trim(d.user_id, ' ')
WHERE p.fraud_rate > 0.7 OR p.max_risk_score > 0.8
