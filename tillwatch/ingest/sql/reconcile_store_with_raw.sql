SELECT d.source_id,
       if(r.source_id IS NULL, 'missing', 'changed') AS status,
       if(r.source_id IS NULL, NULL, concat_ws(',',
           if(d.timestamp IS DISTINCT FROM r.timestamp, 'timestamp', NULL),
           if(d.transaction_id IS DISTINCT FROM r.transaction_id, 'transaction_id', NULL),
           if(d.user_id IS DISTINCT FROM r.user_id, 'user_id', NULL),
           if(d.amount IS DISTINCT FROM r.amount, 'amount', NULL),
           if(d.currency IS DISTINCT FROM r.currency, 'currency', NULL),
           if(d.transaction_type IS DISTINCT FROM r.transaction_type, 'transaction_type', NULL),
           if(d.merchant_category IS DISTINCT FROM r.merchant_category, 'merchant_category', NULL),
           if(d.merchant_name IS DISTINCT FROM r.merchant_name, 'merchant_name', NULL),
           if(d.is_fraud <> (r.is_fraud IS TRUE), 'is_fraud', NULL),
           if(d.risk_score IS DISTINCT FROM r.risk_score, 'risk_score', NULL)
       )) AS changed_fields
FROM $documents_to_raw AS d
LEFT JOIN transactions_raw AS r ON r.source_id = d.source_id
WHERE changed_fields IS DISTINCT FROM ''
