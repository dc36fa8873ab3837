WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_timestamp, source_id) AS n
    FROM $cleaned_versions
    WHERE is_valid_transaction_id
)
SELECT b.transaction_id, b.source_id, a.source_id AS previous_source_id,
       (epoch_us(b.transaction_timestamp) - epoch_us(a.transaction_timestamp)) / 1e6
           AS seconds_since_previous,
       concat_ws(',',
           if(a.user_id IS DISTINCT FROM b.user_id, 'user_id', NULL),
           if(a.amount <> b.amount, 'amount', NULL),
           if(a.currency IS DISTINCT FROM b.currency, 'currency', NULL),
           if(a.is_fraud <> b.is_fraud, 'is_fraud', NULL),
           if(a.risk_score <> b.risk_score, 'risk_score', NULL)
       ) AS changed_fields,
       b.amount - a.amount AS amount_change,
       b.created_at < a.created_at AS overtook_previous
FROM numbered AS a
JOIN numbered AS b ON a.transaction_id = b.transaction_id AND a.n + 1 = b.n
