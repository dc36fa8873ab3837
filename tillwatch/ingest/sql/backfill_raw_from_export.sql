-- Lines are judged one by one, so each stands in as a document under its line number.
WITH lines AS (SELECT * FROM $parsed_export_lines WHERE _id IS NOT NULL),
transaction_docs AS (SELECT * REPLACE (CAST(line_id AS TEXT) AS _id) FROM lines),
backfilled AS (
    SELECT DISTINCT ON (lines._id) good.*
    FROM $documents_to_raw AS good
    JOIN lines ON CAST(lines.line_id AS TEXT) = good.source_id
    WHERE lines._id NOT IN (SELECT source_id FROM transactions_raw)
    ORDER BY lines._id, lines.line_id
)
SELECT CAST(timestamp AS DATE) AS event_date,
       count(*) AS row_count,
       count(*) FILTER (is_new) AS backfilled_rows,
       count(*) FILTER (is_fraud) AS fraud_rows,
       CAST(ifnull(sum(amount), 0) AS DECIMAL(25, 2)) AS total_amount
FROM (SELECT *, FALSE AS is_new FROM transactions_raw UNION ALL SELECT *, TRUE FROM backfilled)
GROUP BY 1
