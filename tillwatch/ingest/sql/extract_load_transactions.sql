SELECT * FROM transactions_raw
UNION ALL
SELECT * FROM $documents_to_raw
WHERE timestamp >= TIMESTAMP '2024-02-29 12:00:00'
  AND source_id NOT IN (SELECT source_id FROM transactions_raw)
