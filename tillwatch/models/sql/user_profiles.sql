-- An ordered mode gives a tie to the smallest value.
SELECT user_id,
       count(*) AS total_transactions,
       min(transaction_timestamp) AS first_transaction_date,
       max(transaction_timestamp) AS last_transaction_date,
       (epoch_us(last_transaction_date) - epoch_us(first_transaction_date)) // 86400000000
           AS customer_lifetime_days,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS total_spent,
       CAST(total_spent AS DOUBLE) / total_transactions AS avg_transaction_amount,
       min(amount) AS min_transaction_amount,
       max(amount) AS max_transaction_amount,
       count(DISTINCT currency) AS currencies_used,
       mode(currency ORDER BY currency) AS most_used_currency,
       count(DISTINCT transaction_type) AS transaction_types_used,
       mode(transaction_type ORDER BY transaction_type) AS most_common_transaction_type,
       count(DISTINCT merchant_category) AS merchant_categories_used,
       count(DISTINCT merchant_name) AS unique_merchants,
       mode(merchant_category ORDER BY merchant_category) AS most_common_merchant_category,
       count(DISTINCT country) AS countries_used,
       count(DISTINCT city) AS cities_used,
       mode(country ORDER BY country) AS most_common_country,
       count(*) FILTER (is_fraud) AS fraud_transactions_count,
       CAST(sum(if(is_fraud, amount, 0)) AS DECIMAL(25, 2)) AS fraud_amount_total,
       fraud_transactions_count / total_transactions AS fraud_rate,
       avg(risk_score) AS avg_risk_score,
       max(risk_score) AS max_risk_score,
       count(DISTINCT device_type) AS device_types_used,
       count(DISTINCT os) AS os_used,
       mode(device_type ORDER BY device_type) AS most_used_device_type,
       mode(transaction_hour ORDER BY transaction_hour) AS most_active_hour,
       mode(transaction_day_of_week ORDER BY transaction_day_of_week) AS most_active_day_of_week,
       max(loaded_at) AS last_loaded_at
FROM $operational_transactions
GROUP BY user_id
