WITH first_run AS (
    WITH transactions_raw AS (SELECT * FROM transactions_raw WHERE created_at < '2024-02-26')
    SELECT * REPLACE (TIMESTAMP '2024-02-26' AS last_loaded_at) FROM $daily_aggregates
),
second_run AS (
    SELECT * FROM $daily_aggregates
    WHERE (transaction_date < (SELECT max(transaction_date) FROM first_run)) IS NOT TRUE
)
SELECT DISTINCT ON (transaction_date, currency, transaction_type, merchant_category, country) *
FROM (SELECT * FROM first_run UNION ALL SELECT * FROM second_run)
ORDER BY last_loaded_at DESC
