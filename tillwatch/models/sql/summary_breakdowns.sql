-- The summary measures overall and along each of the daily table's four dimensions.
SELECT CASE 0
           WHEN grouping(currency) THEN 'by_currency'
           WHEN grouping(country) THEN 'by_country'
           WHEN grouping(transaction_type) THEN 'by_transaction_type'
           WHEN grouping(merchant_category) THEN 'by_merchant_category'
           ELSE 'overall'
       END AS summary_type,
       if(summary_type = 'overall', 'all_time',
          coalesce(currency, country, transaction_type, merchant_category)) AS period,
       count(DISTINCT transaction_date) AS days_analyzed,
       CAST(sum(total_transactions) AS BIGINT) AS total_transactions,
       if(summary_type = 'overall', (SELECT count(*) FROM $user_profiles), NULL) AS total_users,
       CAST(sum(total_amount) AS DECIMAL(25, 2)) AS total_amount,
       avg(avg_amount) AS avg_transaction_amount,
       CAST(sum(fraud_transactions) AS BIGINT) AS total_fraud_transactions,
       CAST(sum(fraud_amount) AS DECIMAL(25, 2)) AS total_fraud_amount,
       avg(fraud_rate) AS overall_fraud_rate,
       avg(avg_risk_score) AS overall_avg_risk_score,
       max(max_risk_score) AS overall_max_risk_score
FROM $daily_aggregates
GROUP BY GROUPING SETS ((), currency, country, transaction_type, merchant_category)
