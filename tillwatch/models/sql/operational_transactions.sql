SELECT * EXCLUDE (source_id, created_at, is_valid, session_id, user_agent,
                  is_valid_transaction_id, is_valid_user_id, is_valid_amount),
       session_id, user_agent, is_valid_transaction_id, is_valid_user_id, is_valid_amount,
       if(amount < 100, 'low', if(amount < 1000, 'medium', 'high')) AS amount_category,
       if(risk_score < 0.4, 'low_risk', if(risk_score < 0.7, 'medium_risk', 'high_risk'))
           AS risk_category,
       CAST(transaction_timestamp AS DATE) AS transaction_date,
       TIMESTAMP '2024-03-01' AS loaded_at
FROM $latest_versions
WHERE is_valid
