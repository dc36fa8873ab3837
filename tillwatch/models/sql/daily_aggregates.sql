SELECT transaction_date, currency, transaction_type, merchant_category, country,
       count(*) AS total_transactions,
       count(DISTINCT user_id) AS unique_users,
       count(DISTINCT merchant_name) AS unique_merchants,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount,
       avg(amount) AS avg_amount,
       min(amount) AS min_amount,
       max(amount) AS max_amount,
       median(CAST(amount AS DOUBLE)) AS median_amount,
       count(*) FILTER (is_fraud) AS fraud_transactions,
       CAST(sum(if(is_fraud, amount, 0)) AS DECIMAL(25, 2)) AS fraud_amount,
       fraud_transactions / total_transactions AS fraud_rate,
       avg(risk_score) AS avg_risk_score,
       max(risk_score) AS max_risk_score,
       count(*) FILTER (amount >= 1000) AS high_amount_transactions,
       count(*) FILTER (amount >= 100 AND amount < 1000) AS medium_amount_transactions,
       count(*) FILTER (amount < 100) AS low_amount_transactions,
       count(*) FILTER (risk_score >= 0.7) AS high_risk_transactions,
       count(*) FILTER (risk_score >= 0.4 AND risk_score < 0.7) AS medium_risk_transactions,
       count(*) FILTER (risk_score < 0.4) AS low_risk_transactions,
       count(DISTINCT device_type) AS unique_device_types,
       count(DISTINCT os) AS unique_os,
       max(loaded_at) AS last_loaded_at,
       array_to_string(
           [ifnull(part, 'NULL') FOR part IN
               [CAST(transaction_date AS TEXT), currency, transaction_type, merchant_category, country]],
           '-') AS unique_key
FROM $operational_transactions
GROUP BY 1, 2, 3, 4, 5
