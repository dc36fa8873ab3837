WITH merchants AS (
    SELECT merchant_category, merchant_name,
           count(*) AS total_transactions,
           count(*) FILTER (is_fraud) AS fraud_transactions,
           CAST(sum(amount) FILTER (is_fraud) AS DECIMAL(25, 2)) AS fraud_amount
    FROM $operational_transactions
    WHERE merchant_name <> ''
    GROUP BY 1, 2
    HAVING fraud_transactions > 0
)
SELECT merchant_category,
       CAST(row_number() OVER (category ORDER BY fraud_amount DESC, merchant_name) AS INTEGER)
           AS position,
       merchant_name, total_transactions, fraud_transactions, fraud_amount,
       CAST(fraud_amount AS DOUBLE) / sum(fraud_amount) OVER category AS category_fraud_share
FROM merchants
WINDOW category AS (PARTITION BY merchant_category)
QUALIFY position <= 10
