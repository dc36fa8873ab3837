SELECT * EXCLUDE (total_users) FROM $summary_breakdowns
WHERE summary_type IN ('by_transaction_type', 'by_merchant_category')
