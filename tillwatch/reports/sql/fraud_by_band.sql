SELECT amount_category, risk_category,
       count(*) AS total_transactions,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount,
       count(*) FILTER (is_fraud) AS fraud_transactions,
       CAST(ifnull(sum(amount) FILTER (is_fraud), 0) AS DECIMAL(25, 2)) AS fraud_amount,
       fraud_transactions / total_transactions AS fraud_rate,
       fraud_transactions / nullif(sum(fraud_transactions) OVER (), 0) AS share_of_all_fraud
FROM $operational_transactions
GROUP BY amount_category, risk_category
