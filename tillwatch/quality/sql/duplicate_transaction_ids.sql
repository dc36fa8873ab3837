SELECT transaction_id,
       count(*) AS row_count,
       count(DISTINCT nullif(user_id, '')) AS distinct_users,
       min(transaction_timestamp) AS first_timestamp,
       max(transaction_timestamp) AS last_timestamp,
       last(source_id ORDER BY transaction_timestamp, source_id) AS kept_source_id
FROM $cleaned_versions
WHERE transaction_id IS NOT NULL
GROUP BY 1
HAVING row_count > 1
