SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id NULLS LAST) AS INTEGER) AS position,
       user_id, count(*) AS transaction_count
FROM transactions_raw
GROUP BY user_id
QUALIFY position <= 10
