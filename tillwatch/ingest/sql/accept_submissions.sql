WITH judged AS (
    SELECT DISTINCT *,
           CASE
               WHEN user_id IS NULL THEN 'missing_user_id'
               WHEN amount IS NULL THEN 'missing_amount'
               WHEN isnan(amount) OR amount < 0 THEN 'bad_amount'
           END AS reject_reason
    FROM api_submissions
)
SELECT request_id, reject_reason IS NULL AS accepted, reject_reason,
       if(accepted, 'TXNR' || request_id, NULL) AS transaction_id,
       user_id, amount,
       ifnull(currency, 'USD') AS currency,
       ifnull(transaction_type, 'debit') AS transaction_type,
       ifnull(merchant_category, 'online') AS merchant_category,
       is_fraud IS TRUE AS is_fraud
FROM judged
