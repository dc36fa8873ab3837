WITH judged AS (
    SELECT user_id, is_fraud,
           if(regexp_matches(md5(user_id), '^[0-7]'), 'A', 'B') AS arm,
           risk_score >= 0.7 OR (arm = 'B' AND amount >= 1000) AS is_flagged
    FROM $operational_transactions
)
SELECT arm,
       count(DISTINCT user_id) AS users,
       count(*) AS transactions,
       count(*) FILTER (is_fraud) AS fraud_transactions,
       count(*) FILTER (is_flagged AND is_fraud) AS true_positives,
       count(*) FILTER (is_flagged AND NOT is_fraud) AS false_positives,
       true_positives / nullif(true_positives + false_positives, 0) AS "precision",
       true_positives / nullif(fraud_transactions, 0) AS recall,
       false_positives / nullif(transactions - fraud_transactions, 0) AS false_positive_rate
FROM judged
GROUP BY arm
