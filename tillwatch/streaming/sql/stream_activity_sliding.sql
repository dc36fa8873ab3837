SELECT date_trunc('hour', timestamp) - to_hours(hours_back) AS window_start,
       window_start + INTERVAL 24 HOUR AS window_end,
       count(*) AS transactions,
       count(*) FILTER (is_fraud) AS fraud_transactions,
       CAST(ifnull(sum(amount), 0) AS DECIMAL(25, 2)) AS total_amount
FROM (SELECT *, unnest(range(24)) AS hours_back FROM transactions_raw)
GROUP BY 1
