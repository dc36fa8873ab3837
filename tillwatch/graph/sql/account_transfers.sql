SELECT DISTINCT transfer_id, timestamp AS sent_at,
       trim(from_user_id, ' ') AS payer, trim(to_user_id, ' ') AS payee
FROM user_transfers
WHERE payer <> '' AND payee <> '' AND payer <> payee
