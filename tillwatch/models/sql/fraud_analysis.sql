SELECT * FROM $fraud_segments
UNION ALL
SELECT 'high_risk_users', user_id, NULL, most_common_country, most_common_merchant_category, NULL,
       total_transactions, fraud_transactions_count, fraud_amount_total,
       fraud_rate, avg_risk_score, max_risk_score,
       100 * CAST(fraud_amount_total AS DOUBLE) / total_spent,
       last_loaded_at
FROM $user_profiles
WHERE fraud_rate > 0.7 OR max_risk_score > 0.8
