-- The rows of each stored layer, the transactions that they stand for, and their money.
WITH measured(relation, transactions, amount, transaction_timestamp) AS (
    SELECT 'operational_transactions', 1, amount, transaction_timestamp FROM $operational_transactions
    UNION ALL SELECT 'daily_aggregates', total_transactions, total_amount, NULL FROM $daily_aggregates
    UNION ALL SELECT 'user_profiles', total_transactions, total_spent, NULL FROM $user_profiles
    UNION ALL SELECT 'fraud_analysis', total_transactions, fraud_amount, NULL FROM $fraud_analysis
    UNION ALL SELECT 'transaction_summary', total_transactions, total_amount, NULL FROM $transaction_summary
),
layers(relation) AS (
    VALUES ('operational_transactions'), ('daily_aggregates'), ('user_profiles'), ('fraud_analysis'),
           ('transaction_summary')
)
SELECT relation,
       count(measured.relation) AS relation_rows,
       CAST(ifnull(sum(transactions), 0) AS BIGINT) AS transactions,
       CAST(ifnull(sum(amount), 0) AS DECIMAL(25, 2)) AS amount,
       CASE WHEN relation = 'operational_transactions'
            THEN count(*) FILTER (transaction_timestamp >= '2024-02-25') END AS rows_since
FROM layers
LEFT JOIN measured USING (relation)
GROUP BY relation
