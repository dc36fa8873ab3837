SELECT merchant_category,
       count(*) FILTER (is_fraud) AS fraud_count,
       CAST(row_number() OVER (ORDER BY fraud_count DESC, merchant_category NULLS LAST) AS INTEGER)
           AS position
FROM transactions_raw
GROUP BY 1
