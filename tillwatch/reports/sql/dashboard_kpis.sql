-- The percentage is rounded half up in whole numbers of hundredths.
SELECT count(*) AS total_transactions,
       count(*) FILTER (is_fraud) AS fraud_transactions,
       CAST((20000 * fraud_transactions + total_transactions) // greatest(2 * total_transactions, 1)
            * 0.01 AS DECIMAL(5, 2)) AS fraud_percentage,
       CAST(ifnull(sum(amount), 0) AS DECIMAL(25, 2)) AS total_amount
FROM transactions_raw
