SELECT 1 AS run, *
FROM (
    WITH transactions_raw AS (SELECT * FROM transactions_raw WHERE created_at < '2024-02-26')
    SELECT * FROM $layer_totals
)
UNION ALL
SELECT 2, * FROM $layer_totals
