SELECT count(*) AS total_transactions,
       count(*) FILTER (is_fraud) AS fraud_transactions,
       (20000 * fraud_transactions + total_transactions) // greatest(2 * total_transactions, 1) / 100
           AS fraud_rate,
       round(ifnull(fsum(amount) FILTER (isfinite(amount)), 0), 2) AS total_amount,
       round(ifnull(favg(amount) FILTER (isfinite(amount)), 0), 2) AS avg_amount,
       count(DISTINCT user_id) AS unique_users
FROM (SELECT DISTINCT ON (_id) * FROM transaction_docs)
