SELECT date_trunc('hour', timestamp) AS window_start,
       count(*) AS total_transactions,
       count(*) FILTER (is_fraud) AS fraud_transactions,
       CAST((20000 * fraud_transactions + total_transactions) // (2 * total_transactions) * 0.01
            AS DECIMAL(5, 2)) AS fraud_percentage,
       if(fraud_percentage < 5, 'ok', if(fraud_percentage < 10, 'warning', 'critical')) AS level
FROM transactions_raw
GROUP BY 1
