SELECT grain, CAST(date_trunc(grain, transaction_date) AS DATE) AS period_start,
       count(*) AS total_transactions,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount,
       count(*) FILTER (is_fraud) AS fraud_transactions,
       CAST(sum(if(is_fraud, amount, 0)) AS DECIMAL(25, 2)) AS fraud_amount,
       fraud_transactions / total_transactions AS fraud_rate,
       avg(risk_score) AS avg_risk_score,
       max(risk_score) AS max_risk_score
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM $operational_transactions)
GROUP BY 1, 2
