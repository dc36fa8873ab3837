-- The Mann-Whitney form: the fraud rows' mean ranks, less the least that they could add up to.
WITH operational AS $operational_transactions,
scoped AS (
    SELECT 'category' AS scope, merchant_category, risk_score, is_fraud FROM operational
    UNION ALL
    SELECT 'overall', NULL, risk_score, is_fraud FROM operational
),
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM scoped
    WINDOW by_score AS (PARTITION BY scope, merchant_category ORDER BY risk_score)
)
SELECT scope, merchant_category,
       count(*) FILTER (is_fraud) AS fraud_transactions,
       count(*) FILTER (NOT is_fraud) AS other_transactions,
       (sum(mean_rank) FILTER (is_fraud) - fraud_transactions * (fraud_transactions + 1) / 2)
           / nullif(fraud_transactions * other_transactions, 0) AS auc
FROM ranked
GROUP BY 1, 2
UNION ALL
SELECT 'overall', NULL, 0, 0, NULL WHERE NOT EXISTS (FROM operational)
