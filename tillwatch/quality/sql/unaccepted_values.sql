WITH staged AS $staged_transactions
SELECT 'currency' AS column_name, currency AS value, count(*) AS row_count
FROM staged
WHERE currency NOT IN ('USD', 'EUR', 'RUB')
GROUP BY 2
UNION ALL
SELECT 'transaction_type', transaction_type, count(*)
FROM staged
WHERE transaction_type NOT IN ('debit', 'credit', 'transfer', 'withdrawal', 'deposit')
GROUP BY 2
