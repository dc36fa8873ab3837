SELECT transaction_type, count(*) AS transaction_count FROM transactions_raw GROUP BY 1
