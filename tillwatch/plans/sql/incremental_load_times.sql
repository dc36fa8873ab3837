-- Operational transactions, each stamped with the run that first saw its winning raw row.
SELECT *, CAST(transaction_timestamp AS DATE) AS transaction_date,
       if(created_at < '2024-02-26', TIMESTAMP '2024-02-26', TIMESTAMP '2024-03-01') AS loaded_at
FROM $latest_versions
WHERE is_valid
