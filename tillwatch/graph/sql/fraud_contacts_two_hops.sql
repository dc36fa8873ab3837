WITH edges AS (SELECT DISTINCT payer, payee FROM $account_transfers),
fraud AS $fraud_users
SELECT onward.payer AS contact_user_id, onward.payee AS onward_user_id,
       count(*) AS fraud_sources,
       onward.payee IN (SELECT user_id FROM fraud) AS onward_is_fraud
FROM fraud
JOIN edges AS paid ON paid.payer = fraud.user_id
JOIN edges AS onward ON onward.payer = paid.payee
GROUP BY 1, 2
