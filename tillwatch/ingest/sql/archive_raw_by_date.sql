SELECT CAST(timestamp AS DATE) AS event_date,
       count(*) AS row_count,
       count(*) FILTER (is_fraud) AS fraud_rows,
       CAST(ifnull(sum(amount), 0) AS DECIMAL(25, 2)) AS total_amount,
       min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp,
       max(created_at) AS last_created_at
FROM transactions_raw
GROUP BY 1
