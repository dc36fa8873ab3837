SELECT merchant_category,
       avg(risk_score) AS avg_risk_score,
       count(*) AS transaction_count,
       CAST(row_number() OVER (
           ORDER BY avg_risk_score DESC NULLS FIRST, merchant_category NULLS LAST
       ) AS INTEGER) AS position
FROM transactions_raw
GROUP BY 1
