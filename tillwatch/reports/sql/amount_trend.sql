SELECT transaction_date, currency,
       count(*) AS total_transactions, CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount
FROM $operational_transactions
GROUP BY 1, 2
