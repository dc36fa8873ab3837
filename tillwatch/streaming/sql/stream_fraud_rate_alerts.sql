WITH transactions_raw AS (
    SELECT DISTINCT _id, timestamp, is_fraud FROM transaction_docs WHERE timestamp IS NOT NULL
)
SELECT * FROM $fraud_rate_alerts WHERE level <> 'ok'
