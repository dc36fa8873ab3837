WITH sides AS (
    SELECT true AS is_stored, * FROM $refresh_daily_high_water_mark
    UNION ALL
    SELECT false, * FROM $daily_aggregates
),
segments AS (
    SELECT transaction_date,
           sum(if(is_stored, -1, 1) * total_transactions) AS transactions,
           sum(if(is_stored, -1, 1) * fraud_transactions) AS frauds,
           sum(if(is_stored, -1, 1) * total_amount) AS amount
    FROM sides
    GROUP BY transaction_date, currency, transaction_type, merchant_category, country
)
SELECT transaction_date,
       count(*) AS stale_segments,
       CAST(sum(transactions) AS BIGINT) AS missing_transactions,
       CAST(sum(frauds) AS BIGINT) AS missing_fraud_transactions,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS missing_amount
FROM segments
WHERE transactions <> 0 OR frauds <> 0 OR amount <> 0
GROUP BY transaction_date
