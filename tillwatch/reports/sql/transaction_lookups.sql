SELECT lookup, transaction_id, user_id, transaction_timestamp, amount, currency, is_fraud, risk_score
FROM (
    SELECT *, unnest([
        if(transaction_timestamp BETWEEN '2024-02-12' AND '2024-02-12 12:00:00', 'time', NULL),
        if(transaction_id = 'TXN10000100', 'transaction', NULL),
        if(user_id = 'USER100007', 'user', NULL),
        if(is_fraud, 'fraud', NULL)
    ]) AS lookup
    FROM $operational_transactions
)
WHERE lookup IS NOT NULL
