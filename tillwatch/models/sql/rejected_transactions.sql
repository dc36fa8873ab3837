SELECT source_id, transaction_id, user_id, amount, transaction_timestamp,
       concat_ws(',',
                 if(is_valid_transaction_id, NULL, 'transaction_id'),
                 if(is_valid_user_id, NULL, 'user_id'),
                 if(is_valid_amount, NULL, 'amount')) AS reasons
FROM $latest_versions
WHERE NOT is_valid
