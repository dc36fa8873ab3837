SELECT CASE 0
           WHEN grouping(currency) THEN 'by_currency'
           WHEN grouping(country) THEN 'by_country'
           ELSE 'overall'
       END AS summary_type,
       if(summary_type = 'overall', 'all_time', coalesce(currency, country)) AS period,
       count(DISTINCT transaction_date) AS days_analyzed,
       nullif(count(*), 0) AS total_transactions,
       if(summary_type = 'overall', count(DISTINCT user_id), NULL) AS total_users,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount,
       avg(amount) AS avg_transaction_amount,
       CAST(sum(CAST(is_fraud AS INTEGER)) AS BIGINT) AS total_fraud_transactions,
       CAST(sum(if(is_fraud, amount, 0)) AS DECIMAL(25, 2)) AS total_fraud_amount,
       avg(CAST(is_fraud AS INTEGER)) AS overall_fraud_rate,
       avg(risk_score) AS overall_avg_risk_score,
       max(risk_score) AS overall_max_risk_score
FROM $operational_transactions
GROUP BY GROUPING SETS ((), currency, country)
