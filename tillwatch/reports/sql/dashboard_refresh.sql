SELECT panel, label, CAST(value AS DECIMAL(25, 2)) AS value
FROM (
    SELECT panel, NULL AS label, value
    FROM (UNPIVOT $dashboard_kpis ON COLUMNS(*) INTO NAME panel VALUE value)
    UNION ALL
    SELECT 'transactions_over_time', strftime(time, '%Y-%m-%d %H:%M:%S.%f'), transactions
    FROM $transactions_over_time
    UNION ALL
    SELECT 'transactions_by_type', transaction_type, transaction_count FROM $transactions_by_type
    UNION ALL
    SELECT 'fraud_by_category', merchant_category, fraud_count FROM $fraud_by_category
    UNION ALL
    SELECT 'recent_transactions', CAST(position AS TEXT), amount FROM $recent_transactions
)
