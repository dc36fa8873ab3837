WITH stores(relation, holds_expired) AS (VALUES ('archive', true), ('transactions_raw', false)),
remaining AS (
    WITH transactions_raw AS (SELECT * FROM transactions_raw WHERE (timestamp < '2024-02-01') IS NOT TRUE)
    SELECT * FROM $layer_totals
)
SELECT relation,
       CASE WHEN holds_expired THEN 0 ELSE (SELECT count(*) FROM transactions_raw) END AS rows_before,
       count(source_id) AS rows_after,
       count(source_id) AS transactions_after,
       CAST(ifnull(sum(amount), 0) AS DECIMAL(25, 2)) AS amount_after
FROM stores
LEFT JOIN transactions_raw ON holds_expired = ifnull(timestamp < '2024-02-01', false)
GROUP BY relation, holds_expired
UNION ALL
SELECT relation, everything.relation_rows, remaining.relation_rows, remaining.transactions, remaining.amount
FROM $layer_totals AS everything
JOIN remaining USING (relation)
