SELECT transaction_id, user_id, transaction_timestamp,
       count(*) OVER earlier AS prior_transactions,
       count(*) FILTER (is_fraud) OVER earlier AS prior_fraud_transactions,
       CAST(ifnull(sum(amount) OVER earlier, 0) AS DECIMAL(25, 2)) AS prior_amount,
       amount / avg(amount) OVER earlier AS amount_to_prior_avg,
       (micros - max(micros) OVER earlier) / 1e6 AS seconds_since_previous,
       if(country IS NULL, NULL, micros = min(micros) OVER (PARTITION BY user_id, country))
           AS is_new_country,
       if(device_type IS NULL, NULL, micros = min(micros) OVER (PARTITION BY user_id, device_type))
           AS is_new_device_type,
       if(ip_address IS NULL, NULL, micros = min(micros) OVER (PARTITION BY user_id, ip_address))
           AS is_new_ip_address
FROM (SELECT *, epoch_us(transaction_timestamp) AS micros FROM $operational_transactions)
WINDOW earlier AS (
    PARTITION BY user_id ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
