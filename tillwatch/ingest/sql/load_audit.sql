WITH classed AS (
    SELECT stored_at, is_fraud,
           CASE
               WHEN row_number() OVER (PARTITION BY _id) > 1 THEN 'repeated'
               WHEN _id IN (SELECT source_id FROM $raw_contract_violations) THEN 'refused'
               WHEN _id IN (SELECT source_id FROM transactions_raw) THEN 'already_loaded'
               ELSE 'inserted'
           END AS class
    FROM transaction_docs
)
SELECT CAST(stored_at AS DATE) AS stored_date,
       count(*) AS delivered,
       count(*) FILTER (is_fraud) AS delivered_fraud,
       count(*) FILTER (class = 'repeated') AS repeated,
       count(*) FILTER (class = 'refused') AS refused,
       count(*) FILTER (class = 'already_loaded') AS already_loaded,
       count(*) FILTER (class = 'inserted') AS inserted,
       count(*) FILTER (class = 'inserted' AND is_fraud) AS inserted_fraud
FROM classed
GROUP BY 1
