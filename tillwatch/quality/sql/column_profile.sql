WITH cells AS (
    SELECT load_date, column_name, value,
           column_name NOT IN ('amount', 'is_fraud', 'risk_score') AS is_text
    FROM (
        SELECT CAST(created_at AS DATE) AS load_date, CAST(COLUMNS(* EXCLUDE (created_at)) AS TEXT)
        FROM transactions_raw
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        transaction_id, user_id, amount, currency, transaction_type, merchant_category,
        merchant_name, is_fraud, risk_score
    ))
)
SELECT load_date, column_name,
       count(*) AS row_count,
       count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       if(is_text, count(*) FILTER (trim(value, ' ') = ''), NULL) AS blank_count,
       CAST(if(is_text, max(length(value)), NULL) AS INTEGER) AS max_length
FROM cells
GROUP BY load_date, column_name, is_text
