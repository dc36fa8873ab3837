-- The raw table after a load of all documents, with no time bound.
SELECT * FROM transactions_raw
UNION ALL
SELECT * FROM $documents_to_raw WHERE source_id NOT IN (SELECT source_id FROM transactions_raw)
