SELECT transaction_id,
       if(o.source_id IS NULL, 'insert', if(n.source_id IS NULL, 'delete', 'update')) AS change,
       o.user_id AS old_user_id, n.user_id AS new_user_id,
       CAST(o.transaction_timestamp AS DATE) AS old_date, n.transaction_date AS new_date,
       o.amount AS old_amount, n.amount AS new_amount
FROM $previous_operational AS o
FULL JOIN $incremental_load_times AS n USING (transaction_id)
WHERE o.source_id IS DISTINCT FROM n.source_id
