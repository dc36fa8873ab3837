SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       country, city,
       count(*) AS total_transactions,
       count(DISTINCT user_id) AS unique_users,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount,
       count(*) FILTER (is_fraud) AS fraud_transactions,
       CAST(sum(if(is_fraud, amount, 0)) AS DECIMAL(25, 2)) AS fraud_amount,
       fraud_transactions / total_transactions AS fraud_rate
FROM $operational_transactions
GROUP BY ROLLUP (country, city)
HAVING count(*) > 0
