SELECT transaction_day_of_week, transaction_hour,
       count(transaction_id) AS total_transactions,
       CAST(ifnull(sum(amount), 0) AS DECIMAL(25, 2)) AS total_amount,
       count(*) FILTER (is_fraud) AS fraud_transactions,
       avg(CAST(is_fraud AS INTEGER)) AS fraud_rate,
       avg(risk_score) AS avg_risk_score
FROM (
    SELECT CAST(n // 24 AS INTEGER) AS transaction_day_of_week,
           CAST(n % 24 AS INTEGER) AS transaction_hour
    FROM range(168) AS hours(n)
)
LEFT JOIN $operational_transactions USING (transaction_day_of_week, transaction_hour)
GROUP BY 1, 2
