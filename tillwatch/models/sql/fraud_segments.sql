SELECT 'daily_fraud' AS analysis_type, CAST(transaction_date AS TEXT) AS dimension_value,
       currency, country, merchant_category, transaction_type,
       total_transactions, fraud_transactions AS fraud_count, fraud_amount,
       fraud_rate, avg_risk_score, max_risk_score,
       100 * CAST(fraud_amount AS DOUBLE) / total_amount AS fraud_amount_percentage,
       last_loaded_at
FROM $daily_aggregates
WHERE fraud_transactions > 0
