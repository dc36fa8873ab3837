SELECT transaction_id, user_id, transaction_timestamp,
       count(*) OVER last_hour AS transactions_1h,
       CAST(sum(amount) OVER last_hour AS DECIMAL(25, 2)) AS amount_1h,
       count(*) OVER last_day AS transactions_24h,
       CAST(sum(amount) OVER last_day AS DECIMAL(25, 2)) AS amount_24h,
       count(DISTINCT country) OVER last_day AS countries_24h
FROM (SELECT *, epoch_us(transaction_timestamp) AS micros FROM $operational_transactions)
WINDOW last_hour AS (PARTITION BY user_id ORDER BY micros RANGE 3599999999 PRECEDING),
       last_day AS (PARTITION BY user_id ORDER BY micros RANGE 86399999999 PRECEDING)
