WITH transfers AS $account_transfers
SELECT a.transfer_id AS first_transfer_id,
       b.transfer_id AS second_transfer_id,
       c.transfer_id AS third_transfer_id,
       a.payer AS user_a, b.payer AS user_b, c.payer AS user_c,
       a.sent_at AS started_at, c.sent_at AS ended_at
FROM transfers AS a
JOIN transfers AS b ON b.payer = a.payee AND b.sent_at > a.sent_at
JOIN transfers AS c ON c.payer = b.payee AND c.payee = a.payer AND c.sent_at > b.sent_at
WHERE c.sent_at <= a.sent_at + INTERVAL 24 HOUR
